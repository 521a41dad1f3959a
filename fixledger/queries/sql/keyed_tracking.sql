-- The tracking rows that have a valid key.
SELECT * REPLACE (try_cast(finding_object_id AS BIGINT) AS finding_object_id)
FROM tracking_feed
WHERE regexp_full_match(tracking_feed.finding_object_id, '\d{1,18}')
