-- Every target of a finding with every one of its categories.
SELECT *
FROM @normalized_targets
JOIN (
    SELECT raw_finding_id, issue_name AS finding_name, severity AS risk_level,
           generate_subscripts(string_split(category, ';'), 1) AS category_pos,
           trim(unnest(string_split(category, ';')), ' ') AS finding_category
    FROM raw_findings
) USING (raw_finding_id)
WHERE finding_category <> ''
