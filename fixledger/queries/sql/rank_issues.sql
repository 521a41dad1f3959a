WITH issues AS (
    SELECT upper(normalized_object) AS host, upper(finding_name) AS name, stg_finding_id AS first_row,
           upper(risk_level) AS label, list_position(@severity_levels, upper(risk_level)) AS level
    FROM staged_findings
    WHERE normalized_object IS NOT NULL AND finding_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host, name ORDER BY stg_finding_id) = 1
), numbers AS (
    SELECT host, name, row_number() OVER (ORDER BY level, first_row) AS number
    FROM issues WHERE level IS NOT NULL
    UNION ALL
    SELECT host, name,
           row_number() OVER (PARTITION BY label ORDER BY first_row)
           + (SELECT count(level) FROM issues) + 100000
    FROM issues WHERE level IS NULL AND label IS NOT NULL
)
SELECT stg_finding_id, normalized_object, finding_name, risk_level, 'N' AS fixed,
       number AS priority_rank, number AS finding_object_id
FROM staged_findings LEFT JOIN numbers ON host = upper(normalized_object) AND name = upper(finding_name)
