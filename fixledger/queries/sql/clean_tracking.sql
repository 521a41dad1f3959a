WITH cells AS @keyed_tracking
SELECT feed_id, finding_object_id, level_of_effort, assigned_to, notes, exception, exception_notes,
       exception_proof, start_date, end_date
FROM @cleaned_cells
