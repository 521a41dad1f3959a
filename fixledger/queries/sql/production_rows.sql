SELECT *, upper(fixed) IS DISTINCT FROM 'Y' AS is_open, upper(risk_level) AS severity,
       (end_date::DATE - start_date::DATE)::INT AS span, if(span >= 0, span, NULL) AS fix_days,
       coalesce(nullif(upper(trim(assigned_to, ' ')), ''), '[missing]') AS assignee
FROM prod_findings
