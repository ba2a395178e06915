WITH {common},
own AS (SELECT team_id, game_date, player_position, coalesce(sum(pts), 0) AS pos_pts FROM clean GROUP BY 1, 2, 3),
opp AS (SELECT opponent_team_id AS team_id, game_date, player_position, coalesce(sum(pts), 0) AS opp_pos_pts
        FROM clean GROUP BY 1, 2, 3)
SELECT coalesce(o.team_id, a.team_id) AS team_id, coalesce(o.game_date, a.game_date) AS game_date,
       coalesce(o.player_position, a.player_position) AS player_position, o.pos_pts, a.opp_pos_pts
FROM own o FULL JOIN opp a
  ON o.team_id = a.team_id AND o.game_date = a.game_date AND o.player_position = a.player_position
