WITH {common},
latest_copy AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, page_pos DESC) AS rn
    FROM feed_complete) WHERE rn = 1
),
kept AS (
  SELECT id, game.id AS game_id, feed_date AS game_date, game.season AS game_season, game.period AS game_period,
         game.home_team_id AS game_home_team_id, game.visitor_team_id AS game_visitor_team_id,
         game.postseason AS game_postseason, 'N' AS game_preseason,
         player.id AS player_id, player.first_name AS player_first_name, player.last_name AS player_last_name,
         player.first_name || ' ' || player.last_name AS player_full_name,
         CASE WHEN trim(player.position) = '' THEN NULL ELSE player.position END AS pos,
         team.id AS team_id, team.abbreviation AS team_abbreviation, team.name AS team_name, team.city AS team_city,
         team.conference AS team_conference, team.division AS team_division,
         min, fga, fgm, fta, ftm, fg3a, fg3m, dreb, oreb, reb, ast, stl, blk, turnover, pf, pts
  FROM latest_copy
  WHERE feed_date IS NOT NULL
    AND (feed_date BETWEEN DATE '2021-10-19' AND DATE '2022-04-10'
         OR feed_date BETWEEN DATE '2022-10-18' AND DATE '2023-04-09' OR feed_date >= DATE '2023-10-24')
),
donor AS (
  SELECT player_full_name, arg_max(pos, (game_date, id)) AS d FROM kept
  WHERE player_full_name IS NOT NULL AND pos IS NOT NULL GROUP BY 1
)
SELECT k.id, k.game_id, k.game_date, k.game_season, k.game_period, k.game_home_team_id, k.game_visitor_team_id,
       k.game_postseason, k.game_preseason, k.player_id, k.player_first_name, k.player_last_name, k.player_full_name,
       CASE WHEN coalesce(k.pos, d.d) = 'F-G' THEN 'G-F' WHEN coalesce(k.pos, d.d) = 'C-F' THEN 'F-C'
            WHEN coalesce(k.pos, d.d) IS NULL THEN 'UNK' ELSE coalesce(k.pos, d.d) END AS player_position,
       k.team_id, k.team_abbreviation, k.team_name, k.team_city, k.team_conference, k.team_division,
       k.game_home_team_id + k.game_visitor_team_id - k.team_id AS opponent_team_id,
       k.min, k.fga, k.fgm, k.fta, k.ftm, k.fg3a, k.fg3m, k.dreb, k.oreb, k.reb, k.ast, k.stl, k.blk, k.turnover, k.pf, k.pts
FROM kept k LEFT JOIN donor d ON k.player_full_name = d.player_full_name
