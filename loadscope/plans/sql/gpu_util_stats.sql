SELECT run_id,
       CAST(count(gpu_util_pct) AS BIGINT) AS util_n,
       avg(gpu_util_pct) AS util_mean,
       max(gpu_util_pct) AS util_max,
       min(gpu_util_pct) AS util_min,
       stddev_samp(gpu_util_pct) AS util_std
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t
GROUP BY run_id
