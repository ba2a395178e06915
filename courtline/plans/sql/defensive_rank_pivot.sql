WITH {common},
sums AS (
  SELECT opponent_team_id AS team_id, player_position, game_date, coalesce(sum(pts), 0) AS v
  FROM clean GROUP BY 1, 2, 3
),
rolled AS (
  SELECT team_id, player_position, game_date,
         avg(v) OVER (PARTITION BY team_id, player_position ORDER BY game_date
                      ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS val,
         lead(game_date) OVER (PARTITION BY team_id, player_position ORDER BY game_date) AS next_date
  FROM sums
),
days AS (
  SELECT team_id, player_position, val,
         unnest(generate_series(game_date, coalesce(next_date - 1, game_date), INTERVAL 1 DAY))::DATE AS day
  FROM rolled
),
ranked AS (
  SELECT day, player_position, team_id,
         rank() OVER (PARTITION BY day, player_position ORDER BY val ASC NULLS LAST) AS rank
  FROM days
)
SELECT player_position, team_id, avg(rank) AS mean_rank, count(*) AS days FROM ranked GROUP BY 1, 2
