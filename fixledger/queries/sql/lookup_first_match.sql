SELECT prod_finding_id, finding_name, r.raw_finding_id AS matched_raw_finding_id,
       impact, urgency, ease_of_implementation
FROM prod_findings
LEFT JOIN (
    FROM raw_findings QUALIFY row_number() OVER (PARTITION BY upper(issue_name) ORDER BY raw_finding_id) = 1
) r ON upper(issue_name) = upper(finding_name)
