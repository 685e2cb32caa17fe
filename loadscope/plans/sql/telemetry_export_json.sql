SELECT run_id, sample_seq, timezone('UTC', ts) AS ts, processes, compute_apps, gpu_util_pct, total_streams
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t
