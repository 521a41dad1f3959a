WITH series AS (
    SELECT object_map_id, snapshot_date - min(snapshot_date) OVER () AS x, open_issues AS y FROM @open_issue_series
)
SELECT object_map_id, count(*)::INT AS points, arg_max(y, x) AS latest_open,
       if(points > 1, regr_slope(y, x), NULL) AS slope,
       if(points > 1, regr_intercept(y, x), NULL) AS intercept,
       if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
FROM series
GROUP BY object_map_id
