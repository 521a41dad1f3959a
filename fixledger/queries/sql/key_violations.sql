SELECT 'object_map' AS table_name, 'object_map_id' AS column_name, 'unique' AS rule_name,
       object_map_id::VARCHAR AS key, count(*) AS row_count
FROM object_map GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'object_map', 'object_name', 'unique', upper(regexp_replace(object_name, @padding, '', 'g')) AS key,
       count(*)
FROM object_map GROUP BY key HAVING count(*) > 1
UNION ALL
SELECT source, 'object_map_id', 'foreign_key', object_map_id::VARCHAR, count(*)
FROM (
    SELECT 'staged_findings' AS source, object_map_id FROM staged_findings
    UNION ALL
    SELECT 'prod_findings', object_map_id FROM prod_findings
) ANTI JOIN object_map USING (object_map_id)
WHERE object_map_id IS NOT NULL
GROUP BY ALL
