WITH {common}
SELECT game_date, player_id, opponent_team_id, fpts_actual, player_fpts_mean_30,
       fpts_actual - player_fpts_mean_30 AS residual,
       CASE WHEN fpts_actual < 0 THEN 0 ELSE sqrt(fpts_actual) END
         - CASE WHEN player_fpts_mean_30 < 0 THEN 0 ELSE sqrt(player_fpts_mean_30) END AS root_residual
FROM baseline
