WITH {common},
inseason AS (
  SELECT game_id, game_season FROM games
  WHERE game_date BETWEEN DATE '2021-10-19' AND DATE '2022-04-10'
     OR game_date BETWEEN DATE '2022-10-18' AND DATE '2023-04-09'
     OR game_date >= DATE '2023-10-24'
)
SELECT p.team_id, i.game_season, count(*) AS games
FROM (SELECT DISTINCT team_id, game_id FROM box_lines) p JOIN inseason i ON p.game_id = i.game_id
GROUP BY 1, 2 HAVING count(*) <> 82
