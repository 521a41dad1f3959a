SELECT host, count(*) AS mentions, count(DISTINCT raw_finding_id) AS findings,
       min(raw_finding_id) AS first_raw_finding_id
FROM @host_mentions
GROUP BY host
