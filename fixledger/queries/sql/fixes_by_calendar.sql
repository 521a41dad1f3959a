SELECT year(end_date)::INT AS end_year, month(end_date)::INT AS end_month, severity,
       quarter(end_date)::INT AS end_quarter,
       count(*) AS issues, count(DISTINCT object_map_id) AS hosts, avg(fix_days) AS mean_fix_days
FROM @production_issues
WHERE end_date IS NOT NULL
GROUP BY ALL
