SELECT upper(exception) AS exception_kind, severity, count(*) AS issues,
       count(*) FILTER (is_open) AS open_issues, count(DISTINCT object_map_id) AS hosts,
       count(*) FILTER (coalesce(trim(exception_notes, ' '), '') = '') AS without_notes,
       count(*) FILTER (coalesce(trim(exception_proof, ' '), '') = '') AS without_proof,
       min(start_date)::DATE AS oldest_start
FROM @production_issues
WHERE trim(exception, ' ') <> ''
GROUP BY ALL
