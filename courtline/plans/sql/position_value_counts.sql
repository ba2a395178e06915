WITH {common}
SELECT player_position, count(*) AS rows FROM clean GROUP BY 1
