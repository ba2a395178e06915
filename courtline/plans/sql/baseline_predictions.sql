WITH {common}
SELECT game_date, player_id, opponent_team_id, fpts_actual, player_fpts_mean_15, player_fpts_mean_30,
       player_fpts_mean_50, player_fpts_mean_60, fpts_avg_met
FROM baseline
