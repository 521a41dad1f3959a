WITH final_map AS MATERIALIZED @extend_object_map,
staged_findings AS MATERIALIZED @tracked_staging,
prod_findings AS (
    WITH object_map AS (FROM final_map) FROM @publish_findings
)
FROM @report_view
