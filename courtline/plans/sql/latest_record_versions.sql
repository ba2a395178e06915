WITH {common},
versions AS (
  SELECT id, count(DISTINCT ingested_at) AS versions,
         count(DISTINCT row(min, fga, fgm, fta, ftm, fg3a, fg3m, dreb, oreb, reb, ast, stl, blk, turnover, pf, pts)) > 1
           AS corrected
  FROM box_lines GROUP BY id
)
SELECT l.id, l.game_id, l.player_id, l.team_id, l.min, l.fga, l.fgm, l.fta, l.ftm, l.fg3a, l.fg3m, l.dreb,
       l.oreb, l.reb, l.ast, l.stl, l.blk, l.turnover, l.pf, l.pts, l.ingested_at, v.versions, v.corrected
FROM latest l JOIN versions v USING (id)
