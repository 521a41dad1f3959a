SELECT finding_object_id, normalized_object, finding_name, risk_level,
       level_of_effort, assigned_to, notes, exception, exception_notes, exception_proof,
       start_date::VARCHAR AS start_date, end_date::VARCHAR AS end_date
FROM @production_issues
