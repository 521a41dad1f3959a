-- The first row of each issue in each export.
SELECT *, upper(finding_name) AS finding_key
FROM report_snapshots
QUALIFY row_number() OVER (PARTITION BY snapshot_date, object_map_id, finding_key ORDER BY snapshot_row_id) = 1
