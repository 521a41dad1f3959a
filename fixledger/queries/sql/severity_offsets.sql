SELECT upper(risk_level) AS severity, count(*) AS issues,
       min(priority_rank) AS first_rank, max(priority_rank) AS last_rank
FROM (
    FROM @rank_issues
    WHERE priority_rank IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY upper(normalized_object), upper(finding_name) ORDER BY stg_finding_id
    ) = 1
)
GROUP BY ALL
