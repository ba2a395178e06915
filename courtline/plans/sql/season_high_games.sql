WITH {common},
tops AS (SELECT game_season, max(pts) AS top FROM clean GROUP BY 1)
SELECT c.game_season, c.player_id, c.game_date, r.first_name, r.last_name, c.pts
FROM clean c JOIN tops t ON c.game_season = t.game_season AND c.pts = t.top
LEFT JOIN roster_players r ON c.player_id = r.player_id
