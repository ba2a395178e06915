WITH {common},
s AS (SELECT fpts_avg_met AS y, round(player_fpts_mean_30 - player_fpts_mean_15, 9) AS score FROM baseline
      WHERE round(player_fpts_mean_30 - player_fpts_mean_15, 9) IS NOT NULL),
pos AS (SELECT score FROM s WHERE y = 1),
neg AS (SELECT score FROM s WHERE y <> 1),
cnt AS (SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives),
u AS (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS u
      FROM pos p, neg n)
SELECT positives, negatives, CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END AS auc
FROM cnt, u
