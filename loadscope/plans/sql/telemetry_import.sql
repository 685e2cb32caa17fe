SELECT run_id, sample_seq, timezone('UTC', ts) AS ts, CAST(row_number() OVER (PARTITION BY run_id ORDER BY sample_seq) - 1 AS BIGINT) AS sample_idx,
       (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY run_id)) / 1000000 AS elapsed_s,
       gpu_util_pct, vram_used_mb, vram_total_mb,
       CASE WHEN vram_total_mb <> 0 THEN 100 * CAST(vram_used_mb AS DOUBLE) / vram_total_mb END AS vram_pct,
       temp_c, power_w, enc1_load, enc2_load, total_streams, host_mem_pct, process_count
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t
