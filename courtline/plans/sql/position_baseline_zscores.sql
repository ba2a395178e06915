WITH {common},
peers AS (SELECT player_position, game_date, avg(player_fpts_mean) AS peer_mean,
                 stddev_samp(player_fpts_mean) AS peer_std FROM form GROUP BY 1, 2)
SELECT f.player_id, f.game_date, f.player_position, p.peer_mean, p.peer_std,
       (f.player_fpts_mean - p.peer_mean) / nullif(p.peer_std, 0) AS fpts_mean_z
FROM form f JOIN peers p ON f.player_position = p.player_position AND f.game_date = p.game_date
