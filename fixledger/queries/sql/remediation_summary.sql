WITH members AS (
    SELECT *, unnest(['severity', 'host', 'category', 'assignee']) AS dimension,
           upper(unnest([risk_level, normalized_object, finding_category, assigned_to])) AS member
    FROM @production_rows
    WHERE finding_object_id IS NOT NULL
)
SELECT dimension, member, count(*) AS issues, count(*) FILTER (NOT is_open) AS fixed_issues,
       count(*) FILTER (is_open) AS open_issues, count(exception) AS excepted_issues,
       avg(fix_days) AS mean_fix_days
FROM (
    FROM members
    QUALIFY row_number() OVER (PARTITION BY dimension, member, finding_object_id ORDER BY prod_finding_id) = 1
)
GROUP BY dimension, member
