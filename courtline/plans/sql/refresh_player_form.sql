WITH {common},
allv AS (
  SELECT l.id, l.player_id, l.team_id, g.game_date, l.min, l.pts, l.reb, l.ast, l.blk, l.stl, l.turnover,
         l.ingested_at, 0 AS src, NULL AS page_id, NULL AS page_pos
  FROM box_lines l LEFT JOIN games g ON l.game_id = g.game_id
  UNION ALL
  SELECT id, player.id, team.id, feed_date, min, pts, reb, ast, blk, stl, turnover, fetched_at, 1, page_id, page_pos
  FROM feed_complete WHERE id IS NOT NULL AND game.id IS NOT NULL AND player.id IS NOT NULL AND team.id IS NOT NULL
),
newest AS (SELECT * FROM allv QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY ingested_at DESC, src DESC, page_id DESC NULLS LAST, page_pos DESC NULLS LAST) = 1),
timed AS (
  SELECT * EXCLUDE (min), pts + 1.2e0 * reb + 1.5e0 * ast + 3e0 * blk + 3e0 * stl - turnover AS fpts,
         CASE WHEN regexp_full_match(trim(min), '[+-]?(\d+(\.\d*)?|\.\d+)') THEN try_cast(trim(min) AS DOUBLE) ELSE 0 END AS min
  FROM newest WHERE game_date IS NOT NULL),
played AS (SELECT * FROM timed WHERE min <> 0 QUALIFY row_number() OVER (PARTITION BY player_id, game_date ORDER BY id DESC) = 1),
renewed AS (
  SELECT player_id, game_date, min, fpts, avg(fpts) OVER w AS player_fpts_mean,
         36 * sum(fpts) OVER w / nullif(sum(min) OVER w, 0) AS player_fpts_per36, avg(min) OVER w AS player_avg_min
  FROM played WINDOW w AS (PARTITION BY player_id ORDER BY game_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING)
),
compared AS (
  SELECT coalesce(n.player_id, o.player_id) AS player_id, coalesce(n.game_date, o.game_date) AS game_date,
         CASE WHEN o.player_id IS NULL THEN 'new' WHEN n.player_id IS NULL THEN 'removed'
              WHEN coalesce(abs(n.min - o.min) > 1e-6, (n.min IS NULL) <> (o.min IS NULL))
                OR coalesce(abs(n.fpts - o.fpts) > 1e-6, (n.fpts IS NULL) <> (o.fpts IS NULL))
                OR coalesce(abs(n.player_fpts_mean - o.player_fpts_mean) > 1e-6, (n.player_fpts_mean IS NULL) <> (o.player_fpts_mean IS NULL))
                OR coalesce(abs(n.player_fpts_per36 - o.player_fpts_per36) > 1e-6, (n.player_fpts_per36 IS NULL) <> (o.player_fpts_per36 IS NULL))
                OR coalesce(abs(n.player_avg_min - o.player_avg_min) > 1e-6, (n.player_avg_min IS NULL) <> (o.player_avg_min IS NULL))
              THEN 'changed' END AS change,
         n.min, n.fpts, n.player_fpts_mean, n.player_fpts_per36, n.player_avg_min
  FROM renewed n FULL JOIN form o ON n.player_id = o.player_id AND n.game_date = o.game_date
)
SELECT * FROM compared WHERE change IS NOT NULL
