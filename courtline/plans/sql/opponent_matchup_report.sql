WITH {common},
sums AS (
  SELECT opponent_team_id AS team_id, player_position, game_date, coalesce(sum(pts), 0) AS v
  FROM clean GROUP BY 1, 2, 3
),
rolled AS (
  SELECT team_id, player_position, game_date,
         avg(v) OVER (PARTITION BY team_id, player_position ORDER BY game_date
                      ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS opp_pos_pts_pg
  FROM sums
),
last_seen AS (
  SELECT team_id, player_position, max(game_date) AS last_date,
         arg_max(opp_pos_pts_pg, game_date) AS opp_pos_pts_pg
  FROM rolled WHERE game_date <= DATE '2024-01-15' GROUP BY 1, 2
)
SELECT l.player_position, l.team_id, t.name AS team_name, l.last_date, l.opp_pos_pts_pg,
       CAST(rank() OVER (PARTITION BY l.player_position ORDER BY l.opp_pos_pts_pg ASC NULLS LAST) AS INTEGER) AS rank
FROM last_seen l LEFT JOIN league_teams t ON l.team_id = t.team_id
