WITH {common},
v AS (SELECT fpts FROM clean WHERE fpts IS NOT NULL),
e AS (SELECT min(fpts) AS lo, max(fpts) AS hi, count(*) AS n,
             stddev_samp(fpts) * power(count(*), -0.2) AS h FROM v),
g AS (SELECT CAST(k AS INTEGER) AS k, e.lo + k * (e.hi - e.lo) / 49.0 AS x FROM range(0, 50) t(k), e)
SELECT g.k, g.x,
       CASE WHEN any_value(e.h) > 0 THEN sum(exp(-power((g.x - v.fpts) / e.h, 2) / 2))
            / (any_value(e.n) * any_value(e.h) * sqrt(2 * pi())) END AS density
FROM g, v, e GROUP BY g.k, g.x
