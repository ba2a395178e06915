WITH {common},
sums AS (
  SELECT opponent_team_id AS team_id, player_position, game_date, coalesce(sum(pts), 0) AS opp_pos_pts,
         coalesce(sum(fpts), 0) AS opp_pos_fpts
  FROM clean GROUP BY opponent_team_id, player_position, game_date
)
SELECT team_id, player_position, game_date, opp_pos_pts, opp_pos_fpts,
       avg(opp_pos_pts) OVER w AS opp_pos_pts_pg, avg(opp_pos_fpts) OVER w AS opp_pos_fpts_pg
FROM sums
WINDOW w AS (PARTITION BY team_id, player_position ORDER BY game_date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
