-- Staging as the fourth step leaves it, before any tracking.
SELECT *,
       NULL::VARCHAR AS level_of_effort,
       NULL::VARCHAR AS assigned_to,
       NULL::VARCHAR AS notes,
       NULL::VARCHAR AS exception,
       NULL::VARCHAR AS exception_notes,
       NULL::VARCHAR AS exception_proof,
       NULL::TIMESTAMP AS start_date,
       NULL::TIMESTAMP AS end_date
FROM @stage_findings
