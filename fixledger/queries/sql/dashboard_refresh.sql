WITH placed AS (
    SELECT unnest(['overall', 'severity', 'host', 'category', 'finding', 'assignee', 'effort', 'exception'])
               AS dimension,
           upper(unnest([NULL, risk_level, normalized_object, finding_category, finding_name, assigned_to,
                         level_of_effort, exception])) AS member,
           *
    FROM @report_view
), members AS (
    SELECT dimension, member, count(*) AS finding_rows, count(DISTINCT object_map_id) AS hosts
    FROM placed WHERE dimension <> 'overall' GROUP BY ALL
    UNION ALL
    SELECT 'overall', NULL, count(*), count(DISTINCT object_map_id) FROM @report_view
), issues AS (
    SELECT dimension, member, finding_object_id AS issue,
           count(*) FILTER (fixed IN ('Y', 'y')) < count(*) AS is_open,
           count(exception) > 0 AS is_excepted,
           count(*) FILTER (trim(assigned_to, ' ') <> '') = 0 AS is_unassigned,
           min(priority_rank) AS place, min(start_date) AS began, max(end_date) - min(start_date) AS days
    FROM placed WHERE finding_object_id IS NOT NULL GROUP BY ALL
)
SELECT m.dimension, m.member, finding_rows, hosts, count(issue) AS issues,
       count(*) FILTER (NOT is_open) AS fixed_issues,
       count(*) FILTER (is_open) AS open_issues,
       count(*) FILTER (is_excepted) AS excepted_issues,
       count(began) FILTER (is_open) AS started_open_issues,
       count(*) FILTER (is_open AND is_unassigned) AS unassigned_open_issues,
       min(place) FILTER (is_open) AS best_open_rank,
       min(began) FILTER (is_open) AS oldest_open_start,
       fixed_issues / nullif(count(issue), 0) AS fixed_share,
       avg(days) FILTER (days >= 0) AS mean_fix_days
FROM members m LEFT JOIN issues i ON m.dimension = i.dimension AND m.member IS NOT DISTINCT FROM i.member
GROUP BY m.dimension, m.member, finding_rows, hosts
