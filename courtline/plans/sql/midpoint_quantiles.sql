WITH {common},
v AS (SELECT fpts, row_number() OVER (ORDER BY fpts) - 1 AS r, count(*) OVER () AS n
      FROM clean WHERE fpts IS NOT NULL),
p AS (SELECT unnest([0.25e0, 0.5e0, 0.75e0]) AS p)
SELECT p.p, (min(v.fpts) FILTER (WHERE v.r = floor(p.p * (v.n - 1)))
           + min(v.fpts) FILTER (WHERE v.r = ceil(p.p * (v.n - 1)))) / 2 AS value
FROM p, v GROUP BY p.p
