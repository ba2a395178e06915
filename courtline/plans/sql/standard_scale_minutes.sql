WITH {common},
e AS (SELECT avg(min) AS m, stddev_samp(min) AS s, stddev_pop(min) AS sp FROM clean)
SELECT player_id, game_date, min, (min - m) / nullif(s, 0) AS min_z_sample, (min - m) / nullif(sp, 0) AS min_z_pop
FROM clean, e
