WITH {common},
v AS (SELECT player_position, fpts FROM clean WHERE fpts IS NOT NULL),
q AS (SELECT player_position, count(*) AS n, quantile_cont(fpts, 0.25) AS q1, quantile_cont(fpts, 0.5) AS median,
             quantile_cont(fpts, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.player_position, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.fpts) FILTER (WHERE v.fpts >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(v.fpts) FILTER (WHERE v.fpts <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
       count(*) FILTER (WHERE v.fpts < q.q1 - 1.5 * (q.q3 - q.q1) OR v.fpts > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v USING (player_position)
GROUP BY q.player_position, q.n, q.q1, q.median, q.q3
