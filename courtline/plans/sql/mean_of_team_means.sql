WITH {common},
t AS (SELECT game_season, team_id AS team_id, player_position, game_id, coalesce(sum(fga), 0) AS fga, coalesce(sum(fgm), 0) AS fgm, coalesce(sum(fta), 0) AS fta, coalesce(sum(ftm), 0) AS ftm, coalesce(sum(fg3a), 0) AS fg3a, coalesce(sum(fg3m), 0) AS fg3m, coalesce(sum(dreb), 0) AS dreb, coalesce(sum(oreb), 0) AS oreb, coalesce(sum(reb), 0) AS reb, coalesce(sum(ast), 0) AS ast, coalesce(sum(stl), 0) AS stl, coalesce(sum(blk), 0) AS blk, coalesce(sum(turnover), 0) AS turnover, coalesce(sum(pf), 0) AS pf, coalesce(sum(pts), 0) AS pts FROM clean GROUP BY game_season, team_id, player_position, game_id),
p AS (SELECT game_season, player_position, team_id, avg(fg3m) AS fg3m_mean, avg(reb) AS reb_mean, avg(ast) AS ast_mean, avg(stl) AS stl_mean, avg(blk) AS blk_mean, avg(turnover) AS turnover_mean, avg(pf) AS pf_mean, avg(pts) AS pts_mean FROM t GROUP BY 1, 2, 3)
SELECT game_season, player_position, count(*) AS teams, avg(fg3m_mean) AS fg3m_mean_of_means, avg(reb_mean) AS reb_mean_of_means, avg(ast_mean) AS ast_mean_of_means, avg(stl_mean) AS stl_mean_of_means, avg(blk_mean) AS blk_mean_of_means, avg(turnover_mean) AS turnover_mean_of_means, avg(pf_mean) AS pf_mean_of_means, avg(pts_mean) AS pts_mean_of_means
FROM p GROUP BY 1, 2
