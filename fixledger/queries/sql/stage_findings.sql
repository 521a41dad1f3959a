SELECT row_number() OVER (ORDER BY raw_finding_id, target_pos, category_pos) AS stg_finding_id,
       raw_finding_id, normalized_object, map_id AS object_map_id, finding_name, finding_category,
       risk_level, target AS impacted_objects
FROM (
    SELECT * FROM @finding_pairs
    WHERE defect IS NULL AND map_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY raw_finding_id, normalized_object, upper(finding_category)
        ORDER BY target_pos, category_pos
    ) = 1
)
