WITH {common},
latest_copy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, page_pos DESC) AS rn
    FROM feed_complete) WHERE rn = 1
)
SELECT id, game.id AS game_id, player.id AS player_id, team.id AS team_id,
       game.home_team_id + game.visitor_team_id - team.id AS opponent_team_id, min,
       fga, fgm, fta, ftm, fg3a, fg3m, dreb, oreb, reb, ast, stl, blk, turnover, pf, pts
FROM latest_copy
WHERE feed_date IS NOT NULL
  AND (feed_date BETWEEN DATE '2021-10-19' AND DATE '2022-04-10'
       OR feed_date BETWEEN DATE '2022-10-18' AND DATE '2023-04-09' OR feed_date >= DATE '2023-10-24')
