WITH copies AS (
    SELECT snapshot_date, snapshot_row_id AS id,
           [upper(v) FOR v IN [normalized_object, finding_name, finding_category, risk_level, fixed]] AS cells,
           row_number() OVER (PARTITION BY snapshot_date, cells ORDER BY snapshot_row_id) AS nth
    FROM report_snapshots
),
o AS (FROM copies JOIN @snapshot_pairs ON snapshot_date = old_date),
n AS (FROM copies JOIN @snapshot_pairs ON snapshot_date = new_date)
SELECT new_date, o.id AS old_row_id, n.id AS new_row_id, old_date,
       CASE WHEN n.id IS NULL THEN '<=' WHEN o.id IS NULL THEN '=>' ELSE '==' END AS side,
       cells[1] AS normalized_object, cells[2] AS finding_name, cells[3] AS finding_category,
       cells[4] AS risk_level, cells[5] AS fixed
FROM o FULL JOIN n USING (old_date, new_date, cells, nth)
