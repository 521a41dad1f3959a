SELECT assignee,
       (row_number() OVER (PARTITION BY assignee ORDER BY priority_rank NULLS LAST, finding_object_id))::INT
           AS queue_position,
       finding_object_id, normalized_object, finding_name, risk_level, priority_rank,
       (DATE '2025-12-31' - start_date::DATE)::INT AS days_open,
       count(*) OVER (PARTITION BY assignee) AS queue_length
FROM @production_issues
WHERE is_open AND exception IS NULL
QUALIFY queue_position <= 10
