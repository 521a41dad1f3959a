SELECT *, open_issues / sum(open_issues) OVER () AS backlog_share
FROM (
    SELECT upper(finding_category) AS category, count(DISTINCT finding_object_id) AS open_issues
    FROM @production_rows
    WHERE is_open AND finding_object_id IS NOT NULL
    GROUP BY ALL
)
