WITH {common}
SELECT l.game_id, g.game_date, count(DISTINCT l.team_id) AS teams, count(*) AS lines
FROM box_lines l LEFT JOIN games g ON l.game_id = g.game_id
GROUP BY l.game_id, g.game_date HAVING count(DISTINCT l.team_id) <> 2
