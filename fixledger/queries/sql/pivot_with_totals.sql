SELECT ['cell', 'category', 'severity', 'grand'][grouping(category, severity) + 1] AS total_level,
       category, severity, count(*) AS finding_rows, count(DISTINCT finding_object_id) AS issues,
       avg(fix_days) AS mean_fix_days
FROM (SELECT *, upper(finding_category) AS category FROM @production_rows)
GROUP BY CUBE (category, severity)
