WITH seen AS (
    SELECT object_map_id, finding_key, snapshot_date, old_date,
           upper(fixed) IS NOT DISTINCT FROM 'Y' AS is_fixed,
           lag(is_fixed) OVER by_date AS was_fixed, lag(snapshot_date) OVER by_date AS seen_before
    FROM @snapshot_issues LEFT JOIN @snapshot_pairs ON snapshot_date = new_date
    WINDOW by_date AS (PARTITION BY object_map_id, finding_key ORDER BY snapshot_date)
)
SELECT object_map_id, finding_key, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(*)::INT AS snapshots, min(snapshot_date) FILTER (is_fixed) AS first_fixed,
       (count(*) FILTER (was_fixed AND NOT is_fixed))::INT AS reopenings,
       (count(*) FILTER (seen_before <> old_date))::INT AS comebacks,
       CASE WHEN max(snapshot_date) < (SELECT max(snapshot_date) FROM report_snapshots) THEN 'gone'
            WHEN arg_max(is_fixed, snapshot_date) THEN 'fixed'
            ELSE 'open'
       END AS last_state
FROM seen
GROUP BY object_map_id, finding_key
