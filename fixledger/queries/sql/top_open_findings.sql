SELECT finding_key, (row_number() OVER (ORDER BY open_hosts DESC, finding_key))::INT AS list_position,
       open_hosts, best_rank
FROM (
    SELECT upper(finding_name) AS finding_key, count(DISTINCT object_map_id) AS open_hosts,
           min(priority_rank) AS best_rank
    FROM @production_rows
    WHERE is_open
    GROUP BY ALL
)
QUALIFY list_position <= 25
