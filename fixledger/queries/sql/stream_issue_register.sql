SELECT object_map_id, upper(finding_name) AS finding_key, count(DISTINCT raw_finding_id) AS reports,
       min(raw_finding_id) AS first_raw_finding_id, first(severity ORDER BY raw_finding_id) AS first_severity,
       min(raw_load_time) AS first_loaded, max(raw_load_time) AS last_loaded
FROM @stage_findings JOIN raw_findings USING (raw_finding_id)
WHERE finding_name IS NOT NULL
GROUP BY ALL
