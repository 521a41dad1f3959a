WITH additions AS (
    SELECT 0 AS turn, 'Unknown' AS name, 'Unknown' AS kind
    WHERE NOT EXISTS (SELECT 1 FROM object_map WHERE upper(object_name) = 'UNKNOWN')
    UNION ALL
    SELECT DISTINCT 1, host, NULL
    FROM @host_mentions
    WHERE host IN @approved_hosts AND host NOT IN @registered_hosts AND host <> 'UNKNOWN'
)
SELECT object_map_id, object_name, object_type, description, false AS is_new FROM object_map
UNION ALL
SELECT (SELECT coalesce(max(object_map_id), 0) FROM object_map) + row_number() OVER (ORDER BY turn, name),
       name, kind, NULL, true
FROM additions
