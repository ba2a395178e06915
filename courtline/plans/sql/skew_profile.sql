WITH {common},
vals AS (
  SELECT 'raw' AS transform, fpts AS x FROM clean WHERE fpts IS NOT NULL
  UNION ALL SELECT 'sqrt', sqrt(fpts) FROM clean WHERE fpts >= 0
  UNION ALL SELECT 'cbrt', cbrt(fpts) FROM clean WHERE fpts >= 0
),
m AS (SELECT transform, avg(x) AS mu, count(*) AS n FROM vals GROUP BY 1),
c AS (SELECT v.transform, m.n, avg(power(v.x - m.mu, 2)) AS m2, avg(power(v.x - m.mu, 3)) AS m3
      FROM vals v JOIN m USING (transform) GROUP BY 1, 2)
SELECT transform, n,
       CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skew_biased,
       CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skew_corrected
FROM c
