SELECT 'detail' AS row_kind, prod_finding_id, object_map_id, fix_days FROM @production_rows
UNION ALL BY NAME
SELECT 'subtotal' AS row_kind, max(prod_finding_id) AS prod_finding_id, object_map_id,
       count(*) FILTER (notes <> '') AS notes_count, count(fix_days) AS days_count,
       sum(fix_days)::BIGINT AS days_sum, avg(fix_days) AS days_mean,
       min(fix_days) AS days_min, max(fix_days) AS days_max,
       CASE WHEN days_min = 0 THEN 0 WHEN product(fix_days) <= 1e300 THEN product(fix_days) END
           AS days_product,
       stddev_samp(fix_days) AS days_sd_sample, stddev_pop(fix_days) AS days_sd_population,
       var_samp(fix_days) AS days_var_sample, var_pop(fix_days) AS days_var_population
FROM @production_rows
GROUP BY object_map_id
HAVING count(*) > 1
