WITH {common},
v AS (SELECT fpts FROM clean WHERE fpts IS NOT NULL),
e AS (SELECT min(fpts) AS lo, max(fpts) AS hi FROM v),
b AS (SELECT CASE WHEN e.hi = e.lo THEN 1
                  ELSE least(CAST(floor((v.fpts - e.lo) / ((e.hi - e.lo) / 20.0)) AS INTEGER) + 1, 20) END AS bin
      FROM v, e),
c AS (SELECT bin, count(*) AS rows FROM b GROUP BY bin),
g AS (SELECT CAST(unnest(range(1, 21)) AS INTEGER) AS bin)
SELECT g.bin, e.lo + (g.bin - 1) * ((e.hi - e.lo) / 20.0) AS lo,
       CASE WHEN g.bin = 20 THEN e.hi ELSE e.lo + g.bin * ((e.hi - e.lo) / 20.0) END AS hi,
       coalesce(c.rows, 0) AS rows
FROM g CROSS JOIN e LEFT JOIN c ON g.bin = c.bin
