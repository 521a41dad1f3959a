-- Each host's open issues at every export, none included.
WITH grid AS (
    SELECT object_map_id, unnest((SELECT list(DISTINCT snapshot_date) FROM report_snapshots)) AS snapshot_date
    FROM (SELECT DISTINCT object_map_id FROM report_snapshots)
)
SELECT object_map_id, snapshot_date,
       count(DISTINCT upper(finding_name)) FILTER (upper(fixed) IS DISTINCT FROM 'Y') AS open_issues
FROM grid LEFT JOIN report_snapshots USING (object_map_id, snapshot_date)
GROUP BY object_map_id, snapshot_date
