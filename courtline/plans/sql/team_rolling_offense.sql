WITH {common},
sums AS (
  SELECT team_id, game_date, coalesce(sum(pts), 0) AS pts, coalesce(sum(fpts), 0) AS fpts
  FROM clean GROUP BY team_id, game_date
)
SELECT team_id, game_date, pts, fpts, avg(pts) OVER w AS pts_pg, avg(fpts) OVER w AS fpts_pg
FROM sums WINDOW w AS (PARTITION BY team_id ORDER BY game_date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
