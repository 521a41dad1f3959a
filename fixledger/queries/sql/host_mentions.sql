-- One row per target in which discovery finds a host.
WITH pieces AS (
    SELECT raw_finding_id, unnest(string_split(affected_targets, ';')) AS text FROM raw_findings
), peeled AS (
    SELECT raw_finding_id, trim(regexp_replace(text, @padding, '', 'g'), '"') AS text FROM pieces
), peeled_again AS (
    SELECT raw_finding_id, trim(regexp_replace(text, @padding, '', 'g'), '"') AS text FROM peeled
), without_path AS (
    SELECT raw_finding_id,
           CASE WHEN strpos(text, '\') = 0 THEN text
                WHEN substr(text, strpos(text, '\') + 2, 1) = ':'
                    THEN regexp_replace(split_part(text, '\', 1), @padding, '', 'g')
           END AS name
    FROM peeled_again
    WHERE length(text) >= 3
      AND upper(text) NOT IN ('NONE', 'FILE', 'ERRORLOG', 'TRANSACTIONLOGFILE')
      AND NOT contains(upper(text), ':FILE:')
), without_database AS (
    SELECT raw_finding_id,
           CASE strpos(name, ':') WHEN 0 THEN name WHEN 2 THEN NULL
                ELSE regexp_replace(split_part(name, ':', 1), @padding, '', 'g')
           END AS server
    FROM without_path
)
SELECT raw_finding_id, upper(split_part(server, '.', 1)) AS host
FROM without_database
WHERE regexp_full_match(split_part(server, '.', 1), '[A-Za-z0-9-]+') AND host NOT LIKE '%DB'
