SELECT run_id, sample_seq, timezone('UTC', ts) AS ts, gpu_util_pct, vram_used_mb, temp_c, power_w,
       '(' || array_to_string(list_transform(load_average, lambda x: CAST(x AS VARCHAR)), ', ') || ')' AS load_average,
       enc1_load AS nvenc1_load, enc2_load AS nvenc2_load, total_streams AS total_concurrent_streams,
       CAST(len(processes) AS BIGINT) AS ffmpeg_process_count,
       CAST(len(compute_apps) AS BIGINT) AS compute_process_count
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t
