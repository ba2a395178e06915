WITH {common},
complete AS (SELECT * FROM form WHERE fpts IS NOT NULL AND min IS NOT NULL AND player_fpts_mean IS NOT NULL AND player_fpts_per36 IS NOT NULL AND player_avg_min IS NOT NULL)
SELECT 'fpts' AS col_a, 'fpts' AS col_b, CASE WHEN stddev_samp(fpts) > 0 THEN 1.0 END AS corr FROM complete
UNION ALL
SELECT 'fpts' AS col_a, 'min' AS col_b, CASE WHEN stddev_samp(fpts) > 0 AND stddev_samp(min) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fpts, min) / (stddev_samp(fpts) * stddev_samp(min)))) END AS corr FROM complete
UNION ALL
SELECT 'fpts' AS col_a, 'player_fpts_mean' AS col_b, CASE WHEN stddev_samp(fpts) > 0 AND stddev_samp(player_fpts_mean) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fpts, player_fpts_mean) / (stddev_samp(fpts) * stddev_samp(player_fpts_mean)))) END AS corr FROM complete
UNION ALL
SELECT 'fpts' AS col_a, 'player_fpts_per36' AS col_b, CASE WHEN stddev_samp(fpts) > 0 AND stddev_samp(player_fpts_per36) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fpts, player_fpts_per36) / (stddev_samp(fpts) * stddev_samp(player_fpts_per36)))) END AS corr FROM complete
UNION ALL
SELECT 'fpts' AS col_a, 'player_avg_min' AS col_b, CASE WHEN stddev_samp(fpts) > 0 AND stddev_samp(player_avg_min) > 0 THEN greatest(-1.0, least(1.0, covar_samp(fpts, player_avg_min) / (stddev_samp(fpts) * stddev_samp(player_avg_min)))) END AS corr FROM complete
UNION ALL
SELECT 'min' AS col_a, 'fpts' AS col_b, CASE WHEN stddev_samp(min) > 0 AND stddev_samp(fpts) > 0 THEN greatest(-1.0, least(1.0, covar_samp(min, fpts) / (stddev_samp(min) * stddev_samp(fpts)))) END AS corr FROM complete
UNION ALL
SELECT 'min' AS col_a, 'min' AS col_b, CASE WHEN stddev_samp(min) > 0 THEN 1.0 END AS corr FROM complete
UNION ALL
SELECT 'min' AS col_a, 'player_fpts_mean' AS col_b, CASE WHEN stddev_samp(min) > 0 AND stddev_samp(player_fpts_mean) > 0 THEN greatest(-1.0, least(1.0, covar_samp(min, player_fpts_mean) / (stddev_samp(min) * stddev_samp(player_fpts_mean)))) END AS corr FROM complete
UNION ALL
SELECT 'min' AS col_a, 'player_fpts_per36' AS col_b, CASE WHEN stddev_samp(min) > 0 AND stddev_samp(player_fpts_per36) > 0 THEN greatest(-1.0, least(1.0, covar_samp(min, player_fpts_per36) / (stddev_samp(min) * stddev_samp(player_fpts_per36)))) END AS corr FROM complete
UNION ALL
SELECT 'min' AS col_a, 'player_avg_min' AS col_b, CASE WHEN stddev_samp(min) > 0 AND stddev_samp(player_avg_min) > 0 THEN greatest(-1.0, least(1.0, covar_samp(min, player_avg_min) / (stddev_samp(min) * stddev_samp(player_avg_min)))) END AS corr FROM complete
UNION ALL
SELECT 'player_fpts_mean' AS col_a, 'fpts' AS col_b, CASE WHEN stddev_samp(player_fpts_mean) > 0 AND stddev_samp(fpts) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_fpts_mean, fpts) / (stddev_samp(player_fpts_mean) * stddev_samp(fpts)))) END AS corr FROM complete
UNION ALL
SELECT 'player_fpts_mean' AS col_a, 'min' AS col_b, CASE WHEN stddev_samp(player_fpts_mean) > 0 AND stddev_samp(min) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_fpts_mean, min) / (stddev_samp(player_fpts_mean) * stddev_samp(min)))) END AS corr FROM complete
UNION ALL
SELECT 'player_fpts_mean' AS col_a, 'player_fpts_mean' AS col_b, CASE WHEN stddev_samp(player_fpts_mean) > 0 THEN 1.0 END AS corr FROM complete
UNION ALL
SELECT 'player_fpts_mean' AS col_a, 'player_fpts_per36' AS col_b, CASE WHEN stddev_samp(player_fpts_mean) > 0 AND stddev_samp(player_fpts_per36) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_fpts_mean, player_fpts_per36) / (stddev_samp(player_fpts_mean) * stddev_samp(player_fpts_per36)))) END AS corr FROM complete
UNION ALL
SELECT 'player_fpts_mean' AS col_a, 'player_avg_min' AS col_b, CASE WHEN stddev_samp(player_fpts_mean) > 0 AND stddev_samp(player_avg_min) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_fpts_mean, player_avg_min) / (stddev_samp(player_fpts_mean) * stddev_samp(player_avg_min)))) END AS corr FROM complete
UNION ALL
SELECT 'player_fpts_per36' AS col_a, 'fpts' AS col_b, CASE WHEN stddev_samp(player_fpts_per36) > 0 AND stddev_samp(fpts) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_fpts_per36, fpts) / (stddev_samp(player_fpts_per36) * stddev_samp(fpts)))) END AS corr FROM complete
UNION ALL
SELECT 'player_fpts_per36' AS col_a, 'min' AS col_b, CASE WHEN stddev_samp(player_fpts_per36) > 0 AND stddev_samp(min) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_fpts_per36, min) / (stddev_samp(player_fpts_per36) * stddev_samp(min)))) END AS corr FROM complete
UNION ALL
SELECT 'player_fpts_per36' AS col_a, 'player_fpts_mean' AS col_b, CASE WHEN stddev_samp(player_fpts_per36) > 0 AND stddev_samp(player_fpts_mean) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_fpts_per36, player_fpts_mean) / (stddev_samp(player_fpts_per36) * stddev_samp(player_fpts_mean)))) END AS corr FROM complete
UNION ALL
SELECT 'player_fpts_per36' AS col_a, 'player_fpts_per36' AS col_b, CASE WHEN stddev_samp(player_fpts_per36) > 0 THEN 1.0 END AS corr FROM complete
UNION ALL
SELECT 'player_fpts_per36' AS col_a, 'player_avg_min' AS col_b, CASE WHEN stddev_samp(player_fpts_per36) > 0 AND stddev_samp(player_avg_min) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_fpts_per36, player_avg_min) / (stddev_samp(player_fpts_per36) * stddev_samp(player_avg_min)))) END AS corr FROM complete
UNION ALL
SELECT 'player_avg_min' AS col_a, 'fpts' AS col_b, CASE WHEN stddev_samp(player_avg_min) > 0 AND stddev_samp(fpts) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_avg_min, fpts) / (stddev_samp(player_avg_min) * stddev_samp(fpts)))) END AS corr FROM complete
UNION ALL
SELECT 'player_avg_min' AS col_a, 'min' AS col_b, CASE WHEN stddev_samp(player_avg_min) > 0 AND stddev_samp(min) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_avg_min, min) / (stddev_samp(player_avg_min) * stddev_samp(min)))) END AS corr FROM complete
UNION ALL
SELECT 'player_avg_min' AS col_a, 'player_fpts_mean' AS col_b, CASE WHEN stddev_samp(player_avg_min) > 0 AND stddev_samp(player_fpts_mean) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_avg_min, player_fpts_mean) / (stddev_samp(player_avg_min) * stddev_samp(player_fpts_mean)))) END AS corr FROM complete
UNION ALL
SELECT 'player_avg_min' AS col_a, 'player_fpts_per36' AS col_b, CASE WHEN stddev_samp(player_avg_min) > 0 AND stddev_samp(player_fpts_per36) > 0 THEN greatest(-1.0, least(1.0, covar_samp(player_avg_min, player_fpts_per36) / (stddev_samp(player_avg_min) * stddev_samp(player_fpts_per36)))) END AS corr FROM complete
UNION ALL
SELECT 'player_avg_min' AS col_a, 'player_avg_min' AS col_b, CASE WHEN stddev_samp(player_avg_min) > 0 THEN 1.0 END AS corr FROM complete
