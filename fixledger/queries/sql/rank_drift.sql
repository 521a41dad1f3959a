WITH o AS (FROM @snapshot_issues JOIN @snapshot_pairs ON snapshot_date = old_date),
n AS (FROM @snapshot_issues JOIN @snapshot_pairs ON snapshot_date = new_date),
heirs AS (
    SELECT new_date AS heir_date, finding_object_id AS held,
           arg_min(object_map_id, snapshot_row_id) AS heir_map_id,
           arg_min(finding_key, snapshot_row_id) AS heir_finding_key
    FROM n GROUP BY ALL
)
SELECT old_date, object_map_id, finding_key, new_date,
       o.finding_object_id AS old_id, n.finding_object_id AS new_id,
       CASE WHEN new_id IS NULL THEN 'gone' WHEN new_id = old_id THEN 'stable' ELSE 'moved' END AS drift,
       heir_map_id, heir_finding_key
FROM o
LEFT JOIN n USING (old_date, new_date, object_map_id, finding_key)
LEFT JOIN heirs ON heir_date = new_date AND held = o.finding_object_id
WHERE o.finding_object_id IS NOT NULL
