SELECT (SELECT count(*) FROM box_lines) AS line_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM box_lines)) AS line_distinct_rows,
       (SELECT count(DISTINCT id) FROM box_lines) AS line_ids,
       (SELECT min(ingested_at) FROM box_lines) AS first_ingested,
       (SELECT max(ingested_at) FROM box_lines) AS last_ingested,
       (SELECT count(*) FROM box_games) AS game_rows,
       (SELECT count(DISTINCT game_id) FROM box_games) AS game_ids,
       (SELECT min(game_date) FROM box_games) AS first_date,
       (SELECT max(game_date) FROM box_games) AS last_date
