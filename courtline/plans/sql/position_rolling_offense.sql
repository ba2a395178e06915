WITH {common},
sums AS (
  SELECT team_id, player_position, game_date, coalesce(sum(pts), 0) AS pos_pts, coalesce(sum(fpts), 0) AS pos_fpts
  FROM clean GROUP BY team_id, player_position, game_date
)
SELECT team_id, player_position, game_date, pos_pts, pos_fpts,
       avg(pos_pts) OVER w AS pos_pts_pg, avg(pos_fpts) OVER w AS pos_fpts_pg
FROM sums
WINDOW w AS (PARTITION BY team_id, player_position ORDER BY game_date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
