SELECT raw_finding_id, assessment_id, c AS category, s AS severity, n AS issue_name,
       (list_count([c, s, n]) - given)::INT AS filled_cells
FROM (
    SELECT raw_finding_id, assessment_id,
           len([cell FOR cell IN [category, severity, issue_name] IF cell <> '']) AS given,
           last_value(nullif(category, '') IGNORE NULLS) OVER above AS c,
           last_value(nullif(severity, '') IGNORE NULLS) OVER above AS s,
           last_value(nullif(issue_name, '') IGNORE NULLS) OVER above AS n
    FROM raw_findings
    WINDOW above AS (PARTITION BY assessment_id ORDER BY raw_finding_id)
)
