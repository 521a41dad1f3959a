SELECT finding_object_id, fix_days, from_top <= 10 AS top_ten, from_bottom <= 10 AS bottom_ten,
       from_top <= tenth AS top_tenth, from_bottom <= tenth AS bottom_tenth
FROM (
    SELECT *, rank() OVER (ORDER BY fix_days DESC) AS from_top, rank() OVER (ORDER BY fix_days) AS from_bottom,
           greatest(count(*) OVER () // 10, 1) AS tenth
    FROM @production_issues
    WHERE fix_days IS NOT NULL
)
