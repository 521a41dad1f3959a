WITH spans AS (
    SELECT severity, start_date::DATE AS began, end_date::DATE AS ended, count(*) AS n
    FROM @production_issues
    WHERE start_date IS NOT NULL AND (span IS NULL OR span >= 0)
    GROUP BY ALL
), days AS (
    SELECT severity, DATE '2024-01-01' + unnest(range(731))::INT AS calendar_day
    FROM (SELECT DISTINCT severity FROM spans)
)
SELECT calendar_day, severity,
       sum(if(began = calendar_day, n, 0))::BIGINT AS started,
       sum(if(ended = calendar_day, n, 0))::BIGINT AS finished,
       sum(if(began <= calendar_day AND (ended IS NULL OR ended > calendar_day), n, 0))::BIGINT AS in_progress
FROM days JOIN spans USING (severity)
GROUP BY calendar_day, severity
