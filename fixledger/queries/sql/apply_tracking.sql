SELECT stg_finding_id, s.finding_object_id,
       if(if(has_end_date, t.end_date, s.end_date) IS NULL, 'N', 'Y') AS fixed,
       if(has_level_of_effort, t.level_of_effort, s.level_of_effort) AS level_of_effort,
       if(has_assigned_to, t.assigned_to, s.assigned_to) AS assigned_to,
       if(has_notes, t.notes, s.notes) AS notes,
       if(has_exception, t.exception, s.exception) AS exception,
       if(has_exception_notes, t.exception_notes, s.exception_notes) AS exception_notes,
       if(has_exception_proof, t.exception_proof, s.exception_proof) AS exception_proof,
       if(has_start_date, t.start_date, s.start_date) AS start_date,
       if(has_end_date, t.end_date, s.end_date) AS end_date
FROM staged_findings s LEFT JOIN @latest_tracking t ON s.finding_object_id = t.finding_object_id
