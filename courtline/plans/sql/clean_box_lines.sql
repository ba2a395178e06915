WITH {common}
SELECT id, game_id, game_date, game_season, player_id, player_position, team_id, opponent_team_id, min,
       fga, fgm, fta, ftm, fg3a, fg3m, dreb, oreb, reb, ast, stl, blk, turnover, pf, pts, fpts
FROM clean
