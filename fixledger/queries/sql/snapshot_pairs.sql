SELECT snapshot_date AS old_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS new_date
FROM (SELECT DISTINCT snapshot_date FROM report_snapshots)
QUALIFY new_date IS NOT NULL
