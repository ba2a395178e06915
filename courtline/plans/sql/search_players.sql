WITH r AS (
  SELECT player_id, first_name || ' ' || last_name AS full_name,
         coalesce(regexp_matches(first_name || ' ' || last_name, 'ko'), false) AS by_pattern,
         coalesce(last_name = 'Armi', false) AS by_surname
  FROM roster_players
)
SELECT * FROM r WHERE by_pattern OR by_surname
