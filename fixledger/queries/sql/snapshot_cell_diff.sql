WITH cells AS (
    SELECT snapshot_date, object_map_id, finding_key, column_name, text
    FROM (
        SELECT * REPLACE (start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date)
        FROM @snapshot_issues
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        risk_level, fixed, assigned_to, exception, exception_notes, exception_proof, start_date, end_date
    ))
)
SELECT new_date, object_map_id, finding_key, column_name, old_date, o.text AS old_value, n.text AS new_value
FROM (FROM cells JOIN @snapshot_pairs ON snapshot_date = old_date) o
JOIN (FROM cells JOIN @snapshot_pairs ON snapshot_date = new_date) n
    USING (old_date, new_date, object_map_id, finding_key, column_name)
WHERE upper(o.text) IS DISTINCT FROM upper(n.text)
