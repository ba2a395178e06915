WITH {common},
t AS (SELECT game_season, opponent_team_id AS team_id, player_position, game_id, coalesce(sum(fga), 0) AS fga, coalesce(sum(fgm), 0) AS fgm, coalesce(sum(fta), 0) AS fta, coalesce(sum(ftm), 0) AS ftm, coalesce(sum(fg3a), 0) AS fg3a, coalesce(sum(fg3m), 0) AS fg3m, coalesce(sum(dreb), 0) AS dreb, coalesce(sum(oreb), 0) AS oreb, coalesce(sum(reb), 0) AS reb, coalesce(sum(ast), 0) AS ast, coalesce(sum(stl), 0) AS stl, coalesce(sum(blk), 0) AS blk, coalesce(sum(turnover), 0) AS turnover, coalesce(sum(pf), 0) AS pf, coalesce(sum(pts), 0) AS pts FROM clean GROUP BY game_season, opponent_team_id, player_position, game_id)
SELECT game_season, player_position, team_id, count(DISTINCT game_id) AS games, avg(fga) AS fga_mean, stddev_samp(fga) AS fga_std, avg(fgm) AS fgm_mean, stddev_samp(fgm) AS fgm_std, avg(fta) AS fta_mean, stddev_samp(fta) AS fta_std, avg(ftm) AS ftm_mean, stddev_samp(ftm) AS ftm_std, avg(fg3a) AS fg3a_mean, stddev_samp(fg3a) AS fg3a_std, avg(fg3m) AS fg3m_mean, stddev_samp(fg3m) AS fg3m_std, avg(dreb) AS dreb_mean, stddev_samp(dreb) AS dreb_std, avg(oreb) AS oreb_mean, stddev_samp(oreb) AS oreb_std, avg(reb) AS reb_mean, stddev_samp(reb) AS reb_std, avg(ast) AS ast_mean, stddev_samp(ast) AS ast_std, avg(stl) AS stl_mean, stddev_samp(stl) AS stl_std, avg(blk) AS blk_mean, stddev_samp(blk) AS blk_std, avg(turnover) AS turnover_mean, stddev_samp(turnover) AS turnover_std, avg(pf) AS pf_mean, stddev_samp(pf) AS pf_std, avg(pts) AS pts_mean, stddev_samp(pts) AS pts_std
FROM t GROUP BY game_season, player_position, team_id
