WITH ages AS (
    SELECT finding_object_id, (DATE '2025-12-31' - start_date::DATE)::INT AS age_days,
           age_days - min(age_days) OVER () AS above,
           max(age_days) OVER () - min(age_days) OVER () AS width
    FROM @production_issues
    WHERE is_open AND start_date IS NOT NULL
)
SELECT finding_object_id, age_days, if(width = 0, 1, above / width) AS bar_length,
       if(width = 0, 3, least(1 + 3 * above // width, 3)) AS band_3,
       if(width = 0, 4, least(1 + 4 * above // width, 4)) AS band_4,
       if(width = 0, 5, least(1 + 5 * above // width, 5)) AS band_5,
       6 - band_5 AS band_5_reversed
FROM ages
