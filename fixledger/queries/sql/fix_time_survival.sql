WITH spells AS (
    SELECT unnest([severity, 'all']) AS name, coalesce(end_date::DATE <= DATE '2025-12-31', false) AS is_finished,
           (if(is_finished, end_date::DATE, DATE '2025-12-31') - start_date::DATE)::INT AS days
    FROM @production_issues
    WHERE start_date::DATE <= DATE '2025-12-31' AND coalesce(span, 0) >= 0
), counts AS (
    SELECT name, days, (SELECT count(*) FROM spells o WHERE o.name = s.name AND o.days >= s.days) AS at_risk,
           count(*) FILTER (is_finished) AS finished, count(*) FILTER (NOT is_finished) AS censored
    FROM spells s GROUP BY name, days
), curves AS (
    SELECT *, product(1 - finished / at_risk) OVER (PARTITION BY name ORDER BY days) AS open_share FROM counts
)
SELECT name AS severity, days AS duration_days, at_risk, finished, censored, open_share,
       min(days) FILTER (open_share <= 0.500000001) OVER (PARTITION BY name) AS median_days
FROM curves
