SELECT min(r.raw_finding_id) AS raw_finding_id, assessment_id,
       first(r.category ORDER BY r.raw_finding_id) AS category,
       first(r.issue_name ORDER BY r.raw_finding_id) AS issue_name,
       first(r.severity ORDER BY r.raw_finding_id) AS severity,
       string_agg(nullif(r.affected_targets, ''), ';' ORDER BY r.raw_finding_id) AS affected_targets,
       string_agg(nullif(r.notes, ''), chr(10) ORDER BY r.raw_finding_id) AS notes,
       count(*) AS merged_rows
FROM raw_findings r
GROUP BY assessment_id, upper(r.category), upper(r.issue_name)
