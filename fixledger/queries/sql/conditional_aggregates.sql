SELECT upper(finding_category) AS category,
       count(*) FILTER (severity = 'CRITICAL') AS critical_rows,
       count(*) FILTER (upper(finding_name) LIKE '%BACKUP%') AS backup_rows,
       coalesce(sum(fix_days) FILTER (fix_days > 30), 0)::BIGINT AS slow_fix_days,
       count(*) FILTER (meets) AS criteria_rows,
       coalesce(sum(fix_days) FILTER (meets), 0)::BIGINT AS criteria_fix_days
FROM (
    SELECT *, (severity = 'CRITICAL' AND start_date >= '2025-01-01')
              OR (severity = 'HIGH' AND upper(level_of_effort) = 'LOW') AS meets
    FROM @production_rows
)
GROUP BY ALL
