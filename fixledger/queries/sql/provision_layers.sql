SELECT 'raw.findings' AS object_name, 'table' AS object_kind, 14 AS column_count,
       count(*) AS rows_kept, 0::BIGINT AS rows_after_reset
FROM raw_findings
UNION ALL SELECT 'stg.findings', 'table', 23, count(*), 0 FROM staged_findings
UNION ALL SELECT 'prod.findings', 'table', 23, count(*), 0 FROM prod_findings
UNION ALL SELECT 'prod.vw_findings', 'view', 17, count(*), 0 FROM prod_findings
UNION ALL
SELECT 'prod.objects_map', 'table', 8,
       count(*) + (count(*) FILTER (upper(object_name) = 'UNKNOWN') = 0)::INT, 1
FROM object_map
