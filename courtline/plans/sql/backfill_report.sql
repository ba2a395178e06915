WITH {common},
short AS (SELECT game_id FROM box_lines GROUP BY game_id HAVING count(DISTINCT team_id) < 2),
refetched AS (SELECT id, game.id AS game_id, team.id AS team_id, fetched_at, page_id, page_pos FROM feed_complete
              WHERE game.id IN (SELECT game_id FROM short)),
allv AS (SELECT id, game_id, team_id, ingested_at, 0 AS src, NULL AS page_id, NULL AS page_pos FROM box_lines
         UNION ALL SELECT id, game_id, team_id, fetched_at, 1, page_id, page_pos FROM refetched),
latest_of_all AS (SELECT * FROM allv QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY ingested_at DESC, src DESC, page_id DESC NULLS LAST, page_pos DESC NULLS LAST) = 1)
SELECT s.game_id, (SELECT max(game_date) FROM games g WHERE g.game_id = s.game_id) AS game_date,
       (SELECT count(DISTINCT id) FROM refetched r WHERE r.game_id = s.game_id) AS refetched,
       (SELECT count(DISTINCT team_id) FROM latest_of_all a WHERE a.game_id = s.game_id) AS teams,
       (SELECT count(DISTINCT team_id) FROM latest_of_all a WHERE a.game_id = s.game_id) = 2 AS complete
FROM short s
