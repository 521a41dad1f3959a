SELECT finding_object_id, level_of_effort, assigned_to, notes, exception, exception_notes, exception_proof,
       start_date, end_date, if(end_date IS NULL, 'N', 'Y') AS fixed, updates, last_feed_id
FROM @latest_tracking
