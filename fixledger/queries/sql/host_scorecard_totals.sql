SELECT if(grouping(object_map_id) = 1, 'total', 'host') AS row_kind, object_map_id, count(*) AS issues,
       count(*) FILTER (is_open) AS open_issues, min(priority_rank) FILTER (is_open) AS best_open_rank,
       max(end_date)::DATE AS last_end_date, open_issues / nullif(issues, 0) AS open_share
FROM @production_issues
GROUP BY ROLLUP (object_map_id)
