-- Each target is put through discovery as a finding of its own.
WITH targets AS MATERIALIZED (
    SELECT target, if(defect IS NULL, normalized_object, NULL) AS linked, count(*) AS copies
    FROM @normalized_targets
    GROUP BY ALL
), readings AS (
    WITH raw_findings AS (SELECT target AS raw_finding_id, target AS affected_targets FROM targets)
    SELECT target, copies, unnest([host, linked]) AS name, unnest(['registers_only', 'links_only']) AS conflict
    FROM targets LEFT JOIN @host_mentions ON raw_finding_id = target
    WHERE host IS DISTINCT FROM linked
)
SELECT name AS host, conflict, sum(copies)::BIGINT AS mentions, min(target) AS example
FROM readings
WHERE name IS NOT NULL
GROUP BY ALL
