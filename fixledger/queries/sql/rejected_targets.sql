SELECT raw_finding_id, target_pos, target, normalized_object, coalesce(defect, 'not_in_map') AS reason
FROM @normalized_targets
WHERE defect IS NOT NULL OR map_id IS NULL
