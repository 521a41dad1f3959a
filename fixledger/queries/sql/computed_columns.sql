SELECT prod_finding_id, DATE '2025-12-31' AS as_of,
       if(upper(risk_level) IN ('CRITICAL', 'HIGH'), 30, 90) AS allowed_days,
       start_date::DATE + allowed_days AS due_on,
       (coalesce(end_date::DATE, as_of) - start_date::DATE)::INT AS age_days,
       age_days / allowed_days AS time_used, age_days > allowed_days AS is_late
FROM prod_findings
