SELECT object_map_id, object_name AS host,
       count(*) FILTER (severity = 'CRITICAL') AS critical,
       count(*) FILTER (severity = 'HIGH') AS high,
       count(*) FILTER (severity = 'MEDIUM') AS medium,
       count(*) FILTER (severity = 'LOW') AS low,
       count(*) FILTER (severity = 'INFORMATIONAL') AS informational,
       count(*) FILTER (NOT list_contains(@severity_levels, severity)) AS other_level,
       count(*) AS row_total
FROM @production_issues LEFT JOIN object_map USING (object_map_id)
WHERE is_open
GROUP BY ALL
