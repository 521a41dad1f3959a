WITH labelled AS (
    SELECT upper(normalized_object) AS host, upper(finding_name) AS finding_key, stg_finding_id AS id,
           upper(risk_level) AS label, list_position(@severity_levels, upper(risk_level)) AS level
    FROM staged_findings
    WHERE normalized_object IS NOT NULL AND finding_name IS NOT NULL
)
SELECT host, finding_key, first(label ORDER BY id) AS first_severity, min(id) AS first_row_id,
       first(label ORDER BY level NULLS LAST) AS worst_severity,
       first(id ORDER BY level NULLS LAST, id) AS worst_row_id, count(*) AS issue_rows
FROM labelled
GROUP BY host, finding_key
HAVING count(level) > 0 AND first_severity IS DISTINCT FROM worst_severity
