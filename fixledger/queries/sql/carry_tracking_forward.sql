SELECT stg_finding_id, prod_finding_id AS source_prod_finding_id,
       if(if(prod_finding_id IS NULL, s.end_date, p.end_date) IS NULL, 'N', 'Y') AS fixed,
       if(prod_finding_id IS NULL, s.level_of_effort, p.level_of_effort) AS level_of_effort,
       if(prod_finding_id IS NULL, s.assigned_to, p.assigned_to) AS assigned_to,
       if(prod_finding_id IS NULL, s.notes, p.notes) AS notes,
       if(prod_finding_id IS NULL, s.exception, p.exception) AS exception,
       if(prod_finding_id IS NULL, s.exception_notes, p.exception_notes) AS exception_notes,
       if(prod_finding_id IS NULL, s.exception_proof, p.exception_proof) AS exception_proof,
       if(prod_finding_id IS NULL, s.start_date, p.start_date) AS start_date,
       if(prod_finding_id IS NULL, s.end_date, p.end_date) AS end_date
FROM staged_findings s
LEFT JOIN (
    FROM prod_findings
    QUALIFY row_number() OVER (PARTITION BY object_map_id, upper(finding_name) ORDER BY prod_finding_id) = 1
) p ON p.object_map_id = s.object_map_id AND upper(p.finding_name) = upper(s.finding_name)
