SELECT prod_finding_id, end_date::DATE AS end_day,
       coalesce(end_day = '2025-12-16', false) AS is_yesterday,
       coalesce(end_day = '2025-12-17', false) AS is_today,
       coalesce(end_day = '2025-12-18', false) AS is_tomorrow,
       coalesce(end_day BETWEEN '2025-12-11' AND '2025-12-17', false) AS in_last_7_days,
       CASE WHEN end_day BETWEEN '2025-12-07' AND '2025-12-13' THEN 'last'
            WHEN end_day BETWEEN '2025-12-14' AND '2025-12-20' THEN 'this'
            WHEN end_day BETWEEN '2025-12-21' AND '2025-12-27' THEN 'next'
       END AS week_period,
       CASE strftime(end_day, '%Y-%m')
            WHEN '2025-11' THEN 'last' WHEN '2025-12' THEN 'this' WHEN '2026-01' THEN 'next'
       END AS month_period
FROM prod_findings
