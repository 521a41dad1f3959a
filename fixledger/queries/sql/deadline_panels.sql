WITH issues AS (
    SELECT [severity, upper(normalized_object), upper(finding_name), assignee, upper(level_of_effort),
            upper(exception)] AS labels,
           (SELECT list(DISTINCT upper(finding_category)) FROM prod_findings p
            WHERE p.finding_object_id = i.finding_object_id) AS categories,
           strftime(end_date, '%Y-%m-01') AS month_finished,
           CASE WHEN NOT is_open THEN 'fixed'
                WHEN trim(exception, ' ') <> '' THEN 'waived'
                WHEN start_date IS NOT NULL THEN 'started'
                ELSE 'waiting'
           END AS state,
           DATE '2025-12-31' - start_date::DATE AS age,
           if(severity IN ('CRITICAL', 'HIGH'), 30, 90) AS allowed,
           fix_days AS days, priority_rank AS place, object_map_id AS host
    FROM @production_issues i
), states AS (
    SELECT *,
           unnest(['overall', 'month_finished', 'severity', 'host', 'finding', 'assignee', 'effort', 'exception'])
               AS dimension,
           unnest(['ALL', month_finished] || labels) AS member
    FROM issues
    UNION ALL
    SELECT *, 'category', unnest(categories) FROM issues
)
SELECT dimension, member, count(*) AS issues, count(DISTINCT host) AS hosts,
       count(*) FILTER (state = 'fixed') AS fixed_issues,
       count(*) FILTER (state <> 'fixed') AS open_issues,
       count(*) FILTER (state = 'waived') AS waived_issues,
       count(*) FILTER (state = 'started') AS in_progress_issues,
       count(*) FILTER (state = 'waiting') AS not_started_issues,
       count(*) FILTER (state = 'started' AND age > allowed) AS overdue_issues,
       fixed_issues / issues AS fixed_share,
       avg(days) FILTER (state = 'fixed') AS mean_fix_days,
       avg(age) FILTER (state = 'started') AS mean_open_days,
       min(place) FILTER (state IN ('started', 'waiting')) AS next_rank
FROM states
GROUP BY dimension, member
