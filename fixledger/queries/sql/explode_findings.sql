SELECT raw_finding_id, target_pos, category_pos::INT AS category_pos, normalized_object,
       if(defect IS NULL, map_id, NULL) AS object_map_id, finding_name, finding_category, risk_level,
       target AS impacted_objects,
       row_number() OVER (
           PARTITION BY raw_finding_id, normalized_object, upper(finding_category)
           ORDER BY target_pos, category_pos
       ) > 1 AS is_repeat
FROM @finding_pairs
