WITH {common},
r AS (SELECT player_id, game_date, min, CASE WHEN fpts < 0 THEN 0.0 ELSE sqrt(fpts) END AS fpts_root,
             cbrt(pts) AS pts_root FROM clean),
e AS (SELECT min(fpts_root) AS a1, max(fpts_root) AS b1, min(pts_root) AS a2, max(pts_root) AS b2,
             min(min) AS a3, max(min) AS b3 FROM r)
SELECT player_id, game_date, fpts_root, (fpts_root - a1) / nullif(b1 - a1, 0) AS fpts_root_scaled,
       pts_root, (pts_root - a2) / nullif(b2 - a2, 0) AS pts_root_scaled, (min - a3) / nullif(b3 - a3, 0) AS min_scaled
FROM r, e
