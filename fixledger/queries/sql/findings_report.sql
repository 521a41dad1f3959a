WITH object_map AS (
    SELECT 1::BIGINT AS object_map_id, 'Unknown' AS object_name, 'Unknown' AS object_type,
           NULL::VARCHAR AS description
), prod_findings AS @tracked_staging
FROM @report_view
