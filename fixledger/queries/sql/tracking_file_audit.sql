WITH keys AS (
    SELECT feed_id, finding_object_id AS number, count(*) AS copies FROM @keyed_tracking GROUP BY ALL
), hits AS (
    SELECT *, (SELECT count(*) FROM staged_findings WHERE finding_object_id = number) AS hit FROM keys
)
SELECT feed_id, total_rows,
       (total_rows - coalesce(sum(copies), 0))::BIGINT AS skipped_rows,
       count(*) FILTER (copies > 1) AS repeated_keys,
       min(number) FILTER (copies > 1) AS lowest_repeated_key,
       count(*) FILTER (hit = 0) AS unmatched_keys,
       repeated_keys = 0 AS accepted,
       if(accepted, coalesce(sum(hit), 0), 0)::BIGINT AS staged_rows_hit
FROM (SELECT feed_id, count(*) AS total_rows FROM tracking_feed GROUP BY ALL) LEFT JOIN hits USING (feed_id)
GROUP BY feed_id, total_rows
