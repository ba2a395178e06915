WITH {common}
SELECT 'own' AS side, game_season, team_id, player_position, game_id,
       coalesce(sum(fga), 0) AS fga, coalesce(sum(fgm), 0) AS fgm, coalesce(sum(fta), 0) AS fta,
       coalesce(sum(ftm), 0) AS ftm, coalesce(sum(fg3a), 0) AS fg3a, coalesce(sum(fg3m), 0) AS fg3m,
       coalesce(sum(dreb), 0) AS dreb, coalesce(sum(oreb), 0) AS oreb, coalesce(sum(reb), 0) AS reb,
       coalesce(sum(ast), 0) AS ast, coalesce(sum(stl), 0) AS stl, coalesce(sum(blk), 0) AS blk,
       coalesce(sum(turnover), 0) AS turnover, coalesce(sum(pf), 0) AS pf, coalesce(sum(pts), 0) AS pts
FROM clean GROUP BY game_season, team_id, player_position, game_id
UNION ALL
SELECT 'opponent' AS side, game_season, opponent_team_id AS team_id, player_position, game_id,
       coalesce(sum(fga), 0), coalesce(sum(fgm), 0), coalesce(sum(fta), 0), coalesce(sum(ftm), 0),
       coalesce(sum(fg3a), 0), coalesce(sum(fg3m), 0), coalesce(sum(dreb), 0), coalesce(sum(oreb), 0),
       coalesce(sum(reb), 0), coalesce(sum(ast), 0), coalesce(sum(stl), 0), coalesce(sum(blk), 0),
       coalesce(sum(turnover), 0), coalesce(sum(pf), 0), coalesce(sum(pts), 0)
FROM clean GROUP BY game_season, opponent_team_id, player_position, game_id
