-- With underscores out of the way, a word boundary is the absence of an ASCII letter or digit.
SELECT raw_finding_id, generate_subscripts(tickets, 1)::INT AS ref_no, upper(unnest(tickets)) AS ticket,
       upper(left(unnest(tickets), 3)) AS ticket_kind, issue_name
FROM (
    SELECT *, regexp_extract_all(replace(notes, '_', ' '), '(?i)\b(?:CHG|INC|REQ)-\d+\b') AS tickets
    FROM raw_findings
)
