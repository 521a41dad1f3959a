WITH texts AS (
    SELECT raw_finding_id, owner,
           regexp_replace(regexp_replace(issue_priority, @padding, '', 'g'), '^\((.*)\)$', '-\1') AS amount,
           nullif(regexp_replace(due_date, @padding, '', 'g'), '1900-01-01') AS text,
           try_cast(regexp_replace(amount, '[$,]', '', 'g') AS DOUBLE) AS number
    FROM raw_findings
)
SELECT raw_finding_id, coalesce(nullif(owner, ''), 'unassigned') AS owner,
       CASE WHEN regexp_full_match(amount, '[+-]?\$?\d[\d,]*(\.\d+)?([eE][+-]?\d+)?') AND isfinite(number)
            THEN number
       END AS priority_value,
       CASE WHEN regexp_full_match(text, '\d{1,5}(\.\d+)?')
            THEN TIMESTAMP '1899-12-30' + to_seconds(round(try_cast(text AS DECIMAL(30, 22)) * 86400))
            ELSE @typed_date
       END AS due_at
FROM texts
