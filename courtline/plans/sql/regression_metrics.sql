WITH {common},
v AS (SELECT fpts_actual AS a, player_fpts_mean_30 AS p FROM baseline
      WHERE fpts_actual IS NOT NULL AND player_fpts_mean_30 IS NOT NULL)
SELECT count(*) AS n,
       avg(power(CASE WHEN a < 0 THEN 0 ELSE sqrt(a) END - CASE WHEN p < 0 THEN 0 ELSE sqrt(p) END, 2)) AS mse_root,
       sqrt(avg(power(a - p, 2))) AS rmse,
       1 - sum(power(a - p, 2)) / nullif(var_pop(a) * count(*), 0) AS r2,
       sum(a - p) AS residual_sum
FROM v
