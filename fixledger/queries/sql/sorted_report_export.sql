SELECT prod_finding_id,
       row_number() OVER (
           ORDER BY upper(assigned_to) NULLS FIRST, upper(normalized_object) NULLS FIRST,
                    priority_rank NULLS FIRST, prod_finding_id
       ) AS sort_position,
       assigned_to, normalized_object, priority_rank, finding_name, finding_category, risk_level, fixed
FROM prod_findings
