SELECT host, count(*) AS entries,
       CASE WHEN length(host) < 3 THEN 'too_short'
            WHEN NOT regexp_full_match(host, '[A-Z0-9-]+') THEN 'bad_characters'
            WHEN host LIKE '%DB' THEN 'database_name'
       END AS defect
FROM @approved_hosts
GROUP BY host
