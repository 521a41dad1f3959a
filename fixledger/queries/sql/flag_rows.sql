WITH stops AS (
    SELECT *, coalesce(trim(exception, ' '), '') <> '' AS waived FROM @production_rows
), flagged AS (
    SELECT prod_finding_id, nullif(concat_ws(',',
        if(span < 0, 'bad_dates', NULL),
        CASE WHEN NOT is_open THEN 'done' WHEN waived THEN 'waived' ELSE nullif(concat_ws(',',
            if(priority_rank BETWEEN 1 AND 100, 'top_rank', NULL),
            if(coalesce(trim(assigned_to, ' '), '') = '', 'unassigned', NULL),
            if(upper(notes) LIKE '%URGENT%', 'urgent', NULL),
            if(upper(finding_name) LIKE 'LOGIN%', 'login', NULL),
            if(upper(finding_name) LIKE '%MISSING', 'missing', NULL),
            if(start_date < '2025-01-01', 'old', NULL)
        ), '') END
    ), '') AS flags
    FROM stops
)
SELECT *, string_split(flags, ',')[1] AS first_flag FROM flagged
