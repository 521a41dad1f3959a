SELECT raw_load_time::DATE AS load_day,
       if(list_contains(@severity_levels, upper(r.severity)), upper(r.severity), 'OTHER') AS severity,
       count(*) AS findings, sum(@target_count)::BIGINT AS targets
FROM raw_findings r
WHERE raw_load_time IS NOT NULL
GROUP BY ALL
