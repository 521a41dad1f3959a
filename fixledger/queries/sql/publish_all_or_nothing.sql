WITH good AS (
    SELECT count(*) AS n, count(DISTINCT finding_object_id) AS issues FROM @publish_findings
), earlier AS (
    SELECT count(*) AS n, count(DISTINCT finding_object_id) AS issues FROM prod_findings
), offer AS (
    SELECT n, issues, (SELECT count(*) FROM staged_findings) AS offered FROM good
)
SELECT 1 AS attempt, offered AS offered_rows, offered - n AS bad_rows, offered = n AS published,
       if(offered = n, n, (SELECT n FROM earlier)) AS production_rows,
       if(offered = n, issues, (SELECT issues FROM earlier)) AS production_issues
FROM offer
UNION ALL
SELECT 2, n, 0, true, n, issues FROM good
