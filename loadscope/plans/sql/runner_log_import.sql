SELECT run_id, ts, gpu_util_percent AS gpu_util_pct, mem_used_mb AS vram_used_mb,
       mem_total_mb AS vram_total_mb, mem_percent, temp_c, power_w
FROM (SELECT *, try_strptime(sample_time, '%Y-%m-%d %H:%M:%S') AS ts FROM (SELECT DISTINCT * FROM runner_samples))
WHERE ts IS NOT NULL
