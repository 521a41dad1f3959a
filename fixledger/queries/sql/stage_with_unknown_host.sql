WITH unknown_host AS (
    SELECT coalesce(min(object_map_id) FILTER (upper(object_name) = 'UNKNOWN'), max(object_map_id) + 1, 1)
    FROM object_map
)
SELECT raw_finding_id, coalesce(map_id, (FROM unknown_host)) AS object_map_id, finding_category,
       normalized_object, map_id IS NULL AND normalized_object <> 'UNKNOWN' AS is_fallback,
       finding_name, risk_level, target AS impacted_objects
FROM @finding_pairs
WHERE defect IS NULL
QUALIFY row_number() OVER (
    PARTITION BY raw_finding_id, coalesce(map_id, (FROM unknown_host)), upper(finding_category)
    ORDER BY target_pos, category_pos
) = 1
