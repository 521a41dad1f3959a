SELECT host, coalesce(entries, 0) AS allowlist_entries, coalesce(d.findings, 0) AS findings,
       coalesce(registered, false) AS in_map,
       CASE WHEN d.findings IS NULL THEN 'not_assessed'
            WHEN registered THEN 'tracked'
            WHEN entries > 0 THEN 'to_register'
            ELSE 'unapproved'
       END AS coverage
FROM @discover_hosts d
FULL JOIN (SELECT host, count(*) AS entries FROM @approved_hosts GROUP BY host) USING (host)
FULL JOIN (SELECT DISTINCT host, true AS registered FROM @registered_hosts) USING (host)
