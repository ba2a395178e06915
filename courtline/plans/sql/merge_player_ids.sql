WITH {common},
ids AS (SELECT DISTINCT player_id, full_name FROM roster),
dated AS (SELECT l.player_id, g.game_date FROM latest l LEFT JOIN games g ON l.game_id = g.game_id),
namesakes AS (
  SELECT i.full_name FROM ids i JOIN dated d ON i.player_id = d.player_id
  WHERE d.game_date IS NOT NULL AND i.full_name IS NOT NULL
  GROUP BY i.full_name, d.game_date HAVING count(DISTINCT i.player_id) > 1
)
SELECT player_id, full_name,
       CASE WHEN full_name IS NULL OR full_name IN (SELECT full_name FROM namesakes) THEN player_id
            ELSE min(player_id) OVER (PARTITION BY full_name) END AS main_id,
       (SELECT count(*) FROM dated d WHERE d.player_id = ids.player_id) AS records
FROM ids
