SELECT run_id, sample_seq, timezone('UTC', ts) AS ts, gpu_util_pct, vram_used_mb, temp_c, total_streams
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t
