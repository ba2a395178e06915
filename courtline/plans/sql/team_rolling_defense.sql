WITH {common},
sums AS (
  SELECT opponent_team_id AS team_id, game_date, coalesce(sum(pts), 0) AS opp_pts,
         coalesce(sum(fpts), 0) AS opp_fpts
  FROM clean GROUP BY opponent_team_id, game_date
)
SELECT team_id, game_date, opp_pts, opp_fpts, avg(opp_pts) OVER w AS opp_pts_pg, avg(opp_fpts) OVER w AS opp_fpts_pg
FROM sums WINDOW w AS (PARTITION BY team_id ORDER BY game_date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
