-- Staging after the steps that extend the map, stage, rank and track.
WITH extended AS MATERIALIZED @extend_object_map,
fresh AS MATERIALIZED (
    WITH object_map AS (FROM extended) FROM @fresh_staging
), ranked AS MATERIALIZED (
    WITH staged_findings AS (FROM fresh)
    SELECT fresh.*, priority_rank, finding_object_id FROM fresh JOIN @rank_issues USING (stg_finding_id)
), tracked AS (
    WITH staged_findings AS (FROM ranked) FROM @apply_tracking
)
SELECT tracked.*, raw_finding_id, normalized_object, object_map_id, finding_name, finding_category,
       risk_level, impacted_objects, priority_rank
FROM ranked JOIN tracked USING (stg_finding_id)
