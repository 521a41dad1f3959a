WITH limits (column_name, required, allowed, longest) AS (
    VALUES ('object_map_id', true, NULL, NULL),
           ('normalized_object', false, NULL, 512),
           ('finding_name', true, NULL, 2048),
           ('finding_category', true, NULL, 1000),
           ('risk_level', true, @severity_levels, 16),
           ('fixed', false, ['Y', 'N'], 1),
           ('level_of_effort', false, ['HIGH', 'MEDIUM', 'LOW'], 32),
           ('assigned_to', false, NULL, 64),
           ('exception', false, ['GPO', 'ORG POLICY', 'OTHER', 'STIG'], 255),
           ('exception_notes', false, NULL, 255),
           ('exception_proof', false, NULL, 255)
), judged AS (
    SELECT stg_finding_id, column_name,
           unnest([
               if(required AND bad_value IS NULL, 'not_null', NULL),
               if(NOT list_contains(allowed, upper(bad_value)), 'allowed_values', NULL),
               if(length(bad_value) > longest, 'max_length', NULL)
           ]) AS rule_name,
           bad_value
    FROM (SELECT stg_finding_id, COLUMNS(* EXCLUDE (stg_finding_id))::VARCHAR FROM staged_findings)
        UNPIVOT INCLUDE NULLS (bad_value FOR column_name IN (COLUMNS(* EXCLUDE (stg_finding_id))))
    JOIN limits USING (column_name)
)
SELECT * FROM judged WHERE rule_name IS NOT NULL
UNION ALL
SELECT stg_finding_id, 'object_map_id', 'foreign_key', object_map_id::VARCHAR
FROM staged_findings ANTI JOIN object_map USING (object_map_id)
WHERE object_map_id IS NOT NULL
