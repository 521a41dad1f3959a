SELECT raw_finding_id, assessment_id, severity, issue_name,
       @target_count::INT AS target_count,
       coalesce(len([c FOR c IN string_split(category, ';') IF trim(c, ' ') <> '']), 0)::INT AS category_count,
       CASE WHEN target_count = 0 THEN 'no_targets'
            WHEN category_count = 0 THEN 'no_category'
            ELSE 'no_linked_host'
       END AS reason
FROM raw_findings ANTI JOIN @stage_findings USING (raw_finding_id)
