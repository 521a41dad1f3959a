WITH steps AS (
    SELECT raw_finding_id, assessment_id, upper(r.severity) AS severity, @target_count AS target_count,
           row_number() OVER sheet = 1
               OR lag(upper(r.severity)) OVER sheet IS DISTINCT FROM upper(r.severity) AS starts_run
    FROM raw_findings r
    WINDOW sheet AS (PARTITION BY assessment_id ORDER BY raw_finding_id)
), runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY assessment_id ORDER BY raw_finding_id) AS run_no
    FROM steps
)
SELECT 'detail' AS row_kind, raw_finding_id, assessment_id, run_no, severity, 1 AS finding_count, target_count
FROM runs
UNION ALL
SELECT 'subtotal', max(raw_finding_id), assessment_id, run_no, severity, count(*), sum(target_count)::BIGINT
FROM runs
GROUP BY assessment_id, run_no, severity
HAVING count(*) > 1
