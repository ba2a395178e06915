WITH {common}
SELECT game_id, game_date, game_season, game_postseason,
       CASE WHEN game_date BETWEEN DATE '2021-10-19' AND DATE '2022-04-10'
              OR game_date BETWEEN DATE '2022-10-18' AND DATE '2023-04-09'
              OR game_date >= DATE '2023-10-24' THEN 'N' ELSE 'Y' END AS game_preseason
FROM games
