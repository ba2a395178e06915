WITH {common},
scored AS (SELECT team_id, game_date, coalesce(sum(pts), 0) AS scored_pts, coalesce(sum(fpts), 0) AS scored_fpts
           FROM clean GROUP BY 1, 2),
allowed AS (SELECT opponent_team_id AS team_id, game_date, coalesce(sum(pts), 0) AS allowed_pts,
                   coalesce(sum(fpts), 0) AS allowed_fpts FROM clean GROUP BY 1, 2)
SELECT s.team_id, s.game_date, scored_pts, scored_fpts, allowed_pts, allowed_fpts
FROM scored s JOIN allowed a ON s.team_id = a.team_id AND s.game_date = a.game_date
