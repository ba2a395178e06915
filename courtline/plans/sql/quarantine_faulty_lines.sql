WITH {common},
checked AS (
  SELECT l.*, g.game_id AS known_game, g.game_home_team_id AS home, g.game_visitor_team_id AS visitor, p.player_id AS known_player
  FROM latest l LEFT JOIN games g ON l.game_id = g.game_id
  LEFT JOIN (SELECT DISTINCT player_id FROM roster_players) p ON l.player_id = p.player_id
),
found AS (
  SELECT *, 'missing_count' AS rule FROM checked
  WHERE fga + fgm + fta + ftm + fg3a + fg3m + dreb + oreb + reb + ast + stl + blk + turnover + pf + pts IS NULL
  UNION ALL SELECT *, 'negative_count' FROM checked
  WHERE fga < 0 OR fgm < 0 OR fta < 0 OR ftm < 0 OR fg3a < 0 OR fg3m < 0 OR dreb < 0 OR oreb < 0 OR reb < 0 OR ast < 0
     OR stl < 0 OR blk < 0 OR turnover < 0 OR pf < 0 OR pts < 0
  UNION ALL SELECT *, 'made_over_attempted' FROM checked WHERE fgm > fga OR ftm > fta OR fg3m > fg3a
  UNION ALL SELECT *, 'rebounds' FROM checked WHERE reb <> oreb + dreb
  UNION ALL SELECT *, 'points' FROM checked WHERE pts <> 2 * fgm + fg3m + ftm
  UNION ALL SELECT *, 'unknown_game' FROM checked WHERE known_game IS NULL
  UNION ALL SELECT *, 'unknown_player' FROM checked WHERE known_player IS NULL
  UNION ALL SELECT *, 'foreign_team' FROM checked WHERE team_id NOT IN (home, visitor)
)
SELECT id, rule, game_id, player_id, team_id FROM found
