WITH issues AS @snapshot_issues,
grid AS (
    SELECT *, unnest((SELECT list(new_date) FROM @snapshot_pairs)) AS snapshot_date
    FROM (SELECT DISTINCT object_map_id, finding_key FROM issues)
), baseline AS (
    SELECT * EXCLUDE (snapshot_date) FROM issues WHERE snapshot_date = (SELECT min(snapshot_date) FROM issues)
)
SELECT object_map_id, finding_key, snapshot_date,
       CASE WHEN b.snapshot_row_id IS NULL AND n.snapshot_row_id IS NULL THEN 'Absent'
            WHEN b.snapshot_row_id IS NULL THEN 'Added'
            WHEN n.snapshot_row_id IS NULL THEN 'Removed'
            WHEN upper(b.risk_level) IS DISTINCT FROM upper(n.risk_level)
                OR upper(b.fixed) IS DISTINCT FROM upper(n.fixed)
                OR upper(b.assigned_to) IS DISTINCT FROM upper(n.assigned_to) THEN 'Changed'
            ELSE 'Same'
       END AS diff_status,
       b.risk_level AS base_risk_level, b.fixed AS base_fixed, b.assigned_to AS base_assigned_to,
       n.risk_level, n.fixed, n.assigned_to
FROM grid
LEFT JOIN baseline b USING (object_map_id, finding_key)
LEFT JOIN issues n USING (object_map_id, finding_key, snapshot_date)
