SELECT finding_object_id, normalized_object, finding_name, finding_category, risk_level, impacted_objects,
       fixed, priority_rank, object_map_id,
       level_of_effort, assigned_to, notes, exception, exception_notes, exception_proof,
       start_date::DATE AS start_date, end_date::DATE AS end_date
FROM prod_findings
