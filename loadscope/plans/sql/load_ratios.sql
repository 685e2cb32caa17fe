SELECT run_id, count(*) AS samples,
       count_if(gpu_util_pct > 50) / count(*) AS high_util_ratio,
       count_if(enc1_load > 0 AND enc2_load > 0) / count(*) AS both_loaded_ratio
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t GROUP BY run_id
