WITH {common}
SELECT *, CASE WHEN round(fpts, 9) >= round(player_fpts_mean, 9) THEN 1 ELSE 0 END AS fpts_avg_met FROM form
