SELECT run_id, total_streams, count(*) AS samples, avg(gpu_util_pct) AS util_mean,
       min(gpu_util_pct) AS util_min, max(gpu_util_pct) AS util_max
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t GROUP BY run_id, total_streams
