SELECT *,
       CASE WHEN fix_days > mean_days THEN 'above' WHEN fix_days < mean_days THEN 'below' ELSE 'equal' END
           AS side,
       coalesce(abs(fix_days - mean_days) > sd_days, false) AS beyond_one_sd,
       coalesce(abs(fix_days - mean_days) > 2 * sd_days, false) AS beyond_two_sd
FROM (
    SELECT finding_object_id, fix_days, avg(fix_days) OVER () AS mean_days,
           stddev_samp(fix_days) OVER () AS sd_days
    FROM @production_issues
    WHERE fix_days IS NOT NULL
)
