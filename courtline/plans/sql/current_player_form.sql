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
recent AS (SELECT * FROM played QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY game_date DESC) <= 15)
SELECT player_id, arg_max(team_id, game_date) AS team_id, max(game_date) AS last_game_date, count(*) AS games,
       avg(fpts) AS fpts_mean, 36 * sum(fpts) / nullif(sum(min), 0) AS fpts_per36, avg(min) AS avg_min
FROM recent GROUP BY player_id
