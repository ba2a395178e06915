WITH {common},
v AS (SELECT player_fpts_mean AS x, fpts AS y FROM form WHERE fpts IS NOT NULL AND player_fpts_mean IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM v
