-- DuckDB measures edits in bytes, so other characters, which no host has, first become one byte.
SELECT d.host, a.host AS suggestion, (count(*) OVER (PARTITION BY d.host))::INT AS candidates, findings
FROM (FROM @discover_hosts ANTI JOIN @approved_hosts USING (host)) d
JOIN (SELECT DISTINCT host, regexp_replace(host, '[^ -~]', '?', 'g') AS plain FROM @approved_hosts) a
    ON levenshtein(d.host, a.plain) = 1
