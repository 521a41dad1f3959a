WITH o AS (FROM @snapshot_issues JOIN @snapshot_pairs ON snapshot_date = old_date),
n AS (FROM @snapshot_issues JOIN @snapshot_pairs ON snapshot_date = new_date)
SELECT new_date, object_map_id, finding_key, old_date,
       CASE WHEN o.snapshot_row_id IS NULL THEN 'Added'
            WHEN n.snapshot_row_id IS NULL THEN 'Removed'
            WHEN upper(o.risk_level) IS DISTINCT FROM upper(n.risk_level)
                OR upper(o.fixed) IS DISTINCT FROM upper(n.fixed)
                OR upper(o.assigned_to) IS DISTINCT FROM upper(n.assigned_to)
                OR o.end_date IS DISTINCT FROM n.end_date THEN 'Changed'
            ELSE 'Same'
       END AS diff_status,
       o.risk_level AS old_risk_level, o.fixed AS old_fixed,
       o.assigned_to AS old_assigned_to, o.end_date AS old_end_date,
       n.risk_level AS new_risk_level, n.fixed AS new_fixed,
       n.assigned_to AS new_assigned_to, n.end_date AS new_end_date
FROM o FULL JOIN n USING (old_date, new_date, object_map_id, finding_key)
