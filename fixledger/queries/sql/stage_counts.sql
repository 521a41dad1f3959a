WITH pairs AS (
    SELECT at_home, defect IS NULL AND map_id IS NOT NULL AS linked FROM @finding_pairs
), staged_findings AS MATERIALIZED (
    SELECT *, 'N' AS fixed FROM @fresh_staging
)
SELECT 'raw' AS stage, 1 AS stage_no, count(*) AS row_count FROM raw_findings
UNION ALL SELECT 'exploded', 2, count(*) FROM pairs
UNION ALL SELECT 'suffix_stripped', 3, count(*) FROM pairs WHERE at_home
UNION ALL SELECT 'rejected', 4, count(*) FROM pairs WHERE NOT linked
UNION ALL SELECT 'linked', 5, count(*) FROM pairs WHERE linked
UNION ALL
SELECT 'duplicates_removed', 6, count(*) - (SELECT count(*) FROM staged_findings) FROM pairs WHERE linked
UNION ALL SELECT 'staged', 7, count(*) FROM staged_findings
UNION ALL SELECT 'ranked', 8, count(priority_rank) FROM @rank_issues
UNION ALL
SELECT 'publishable', 9, count(*) FROM staged_findings ANTI JOIN @check_constraints USING (stg_finding_id)
