WITH {common}
SELECT game_id, game_date, game_period, game_period - 4 AS overtimes FROM games WHERE game_period > 4
