SELECT row_number() OVER (ORDER BY stg_finding_id) AS prod_finding_id,
       raw_finding_id, normalized_object, object_map_id, finding_name, finding_category, risk_level,
       impacted_objects, fixed, priority_rank, finding_object_id,
       level_of_effort, assigned_to, notes, exception, exception_notes, exception_proof, start_date, end_date
FROM staged_findings ANTI JOIN @check_constraints USING (stg_finding_id)
