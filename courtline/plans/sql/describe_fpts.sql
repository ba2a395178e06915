WITH {common}
SELECT count(fpts) AS count, avg(fpts) AS mean, stddev_samp(fpts) AS std, min(fpts) AS min,
       quantile_cont(fpts, 0.25) AS q25, quantile_cont(fpts, 0.5) AS q50, quantile_cont(fpts, 0.75) AS q75,
       max(fpts) AS max
FROM clean WHERE fpts IS NOT NULL
