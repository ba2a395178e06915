WITH {common},
d AS (SELECT max(g.game_date) AS d FROM box_games g WHERE g.game_id IN (SELECT game_id FROM box_lines)),
fresh AS (
  SELECT id, game.id AS game_id, player.id AS player_id, team.id AS team_id, min, fga, fgm, fta, ftm, fg3a, fg3m,
         dreb, oreb, reb, ast, stl, blk, turnover, pf, pts, fetched_at AS ingested_at, 1 AS src, page_id, page_pos
  FROM feed_complete WHERE feed_date >= (SELECT d FROM d)
),
allv AS (
  SELECT id, game_id, player_id, team_id, min, fga, fgm, fta, ftm, fg3a, fg3m, dreb, oreb, reb, ast, stl, blk,
         turnover, pf, pts, ingested_at, 0 AS src, NULL::BIGINT AS page_id, NULL::INTEGER AS page_pos FROM box_lines
  UNION ALL SELECT * FROM fresh
)
SELECT * EXCLUDE (src, page_id, page_pos, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, ingested_at DESC, page_id DESC NULLS LAST,
                                                     page_pos DESC NULLS LAST) AS rn FROM allv)
WHERE rn = 1
