-- The first row of each numbered issue.
SELECT * FROM @production_rows
WHERE finding_object_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY finding_object_id ORDER BY prod_finding_id) = 1
