WITH {common}
SELECT player_id, game_date, CASE WHEN game_date <= (SELECT cut FROM split_cut) THEN 'train' ELSE 'test' END AS split
FROM clean
