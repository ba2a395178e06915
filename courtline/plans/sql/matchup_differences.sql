WITH {common},
off AS (
  SELECT team_id, game_date,
         avg(s) OVER (PARTITION BY team_id ORDER BY game_date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS fpts_pg
  FROM (SELECT team_id, game_date, coalesce(sum(fpts), 0) AS s FROM clean GROUP BY 1, 2)
),
def AS (
  SELECT team_id, game_date,
         avg(s) OVER (PARTITION BY team_id ORDER BY game_date ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS opp_fpts_pg
  FROM (SELECT opponent_team_id AS team_id, game_date, coalesce(sum(fpts), 0) AS s FROM clean GROUP BY 1, 2)
)
SELECT f.player_id, f.game_date, f.fpts - f.player_fpts_mean AS fpts_vs_mean, o.fpts_pg - d.opp_fpts_pg AS team_vs_opp
FROM form f
LEFT JOIN off o ON f.team_id = o.team_id AND f.game_date = o.game_date
LEFT JOIN def d ON f.opponent_team_id = d.team_id AND f.game_date = d.game_date
