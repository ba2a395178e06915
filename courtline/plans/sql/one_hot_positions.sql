WITH {common}
SELECT player_id, game_date,
       CAST(player_position = 'G' AS INTEGER) AS pos_G, CAST(player_position = 'G-F' AS INTEGER) AS pos_G_F,
       CAST(player_position = 'F' AS INTEGER) AS pos_F, CAST(player_position = 'F-C' AS INTEGER) AS pos_F_C,
       CAST(player_position = 'C' AS INTEGER) AS pos_C, CAST(player_position = 'UNK' AS INTEGER) AS pos_UNK
FROM clean
