WITH {common}
SELECT (SELECT count(DISTINCT player_id) FROM roster_players) AS players,
       (SELECT count(*) FROM roster WHERE pos IS NULL) AS missing_before,
       (SELECT count(*) FROM positions WHERE position = 'UNK') AS missing_after,
       (SELECT count(*) FROM roster_players WHERE first_name IS NULL OR last_name IS NULL) AS unnamed_players,
       (SELECT count(*) FROM box_lines b WHERE NOT EXISTS (
          SELECT 1 FROM roster_players r WHERE r.player_id = b.player_id)) AS lines_unknown_player
