-- Per issue, the cleaned cell of the highest accepted file that has each column, and whether any has.
WITH accepted AS (
    SELECT * FROM @keyed_tracking
    QUALIFY count(*) OVER (PARTITION BY feed_id) = count(DISTINCT finding_object_id) OVER (PARTITION BY feed_id)
), cells AS (
    SELECT finding_object_id, count(*) AS updates, max(feed_id) AS last_feed_id,
           arg_max(level_of_effort, feed_id) AS level_of_effort, count(level_of_effort) > 0 AS has_level_of_effort,
           arg_max(assigned_to, feed_id) AS assigned_to, count(assigned_to) > 0 AS has_assigned_to,
           arg_max(notes, feed_id) AS notes, count(notes) > 0 AS has_notes,
           arg_max(exception, feed_id) AS exception, count(exception) > 0 AS has_exception,
           arg_max(exception_notes, feed_id) AS exception_notes, count(exception_notes) > 0 AS has_exception_notes,
           arg_max(exception_proof, feed_id) AS exception_proof, count(exception_proof) > 0 AS has_exception_proof,
           arg_max(start_date, feed_id) AS start_date, count(start_date) > 0 AS has_start_date,
           arg_max(end_date, feed_id) AS end_date, count(end_date) > 0 AS has_end_date
    FROM accepted
    GROUP BY finding_object_id
)
FROM @cleaned_cells
