SELECT arg_min(label, prod_finding_id) AS assignee, nullif(count(finding_name), 0) AS finding_rows,
       nullif(count(notes), 0) AS noted_rows, sum(fix_days)::BIGINT AS total_fix_days
FROM (SELECT *, coalesce(nullif(assigned_to, ''), '[missing]') AS label FROM @production_rows)
GROUP BY upper(label)
