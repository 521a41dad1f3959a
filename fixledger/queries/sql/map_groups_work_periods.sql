-- A span opens a period unless an earlier one reaches at least the day before it. The peak is on some span's first day.
WITH spans AS (
    SELECT object_map_id, start_date::DATE AS first_day, coalesce(end_date::DATE, DATE '2025-12-31') AS last_day
    FROM @production_issues WHERE first_day <= last_day
), starts AS (
    SELECT s.object_map_id, s.first_day, count(*) FILTER (o.last_day >= s.first_day) AS under_way,
           bool_or(o.first_day < s.first_day AND o.last_day + 1 >= s.first_day) AS continues
    FROM (SELECT DISTINCT object_map_id, first_day FROM spans) s
    JOIN spans o ON o.object_map_id = s.object_map_id AND o.first_day <= s.first_day
    GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY object_map_id ORDER BY first_day)::INT AS period_no
    FROM starts
)
SELECT object_map_id, period_no, min(first_day) AS period_start, max(last_day) AS period_end,
       count(*) AS issues, max(under_way) AS peak_issues
FROM spans JOIN numbered USING (object_map_id, first_day)
GROUP BY ALL
