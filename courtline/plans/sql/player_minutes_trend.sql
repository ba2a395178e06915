WITH {common}
SELECT player_id, game_season, game_date, min, count(*) OVER before AS games_played,
       avg(min) OVER (PARTITION BY player_id, game_season ORDER BY game_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS avg_min
FROM clean
WINDOW before AS (PARTITION BY player_id, game_season ORDER BY game_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
