WITH {common},
v AS (SELECT fpts, row_number() OVER (ORDER BY fpts) - 1 AS r, count(*) OVER () AS n
      FROM clean WHERE fpts IS NOT NULL),
q AS (SELECT (min(fpts) FILTER (WHERE r = floor(0.25e0 * (n - 1))) + min(fpts) FILTER (WHERE r = ceil(0.25e0 * (n - 1)))) / 2 AS q1,
             (min(fpts) FILTER (WHERE r = floor(0.75e0 * (n - 1))) + min(fpts) FILTER (WHERE r = ceil(0.75e0 * (n - 1)))) / 2 AS q3
      FROM v)
SELECT c.player_id, c.game_date, c.fpts, q.q3 + 1.5 * (q.q3 - q.q1) AS fence
FROM clean c, q WHERE c.fpts <= q.q3 + 1.5 * (q.q3 - q.q1)
