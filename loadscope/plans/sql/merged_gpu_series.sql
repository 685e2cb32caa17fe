WITH monitor AS (
    SELECT DISTINCT ON (run_id, sample_seq) run_id, sample_seq, timezone('UTC', ts) AS ts, gpu_util_pct, vram_used_mb, vram_total_mb,
           temp_c, power_w
    FROM telemetry WHERE vram_used_mb IS NOT NULL
),
runner AS (
    SELECT * FROM (SELECT *, try_strptime(sample_time, '%Y-%m-%d %H:%M:%S') AS ts FROM (SELECT DISTINCT * FROM runner_samples))
    WHERE ts IS NOT NULL AND mem_total_mb <> 1
)
SELECT run_id, 'monitor' AS source, sample_seq, ts, gpu_util_pct, vram_used_mb, vram_total_mb, temp_c, power_w FROM monitor
UNION ALL
SELECT run_id, 'runner', NULL, ts, gpu_util_percent, mem_used_mb, mem_total_mb, temp_c, power_w FROM runner r
WHERE NOT EXISTS (
    SELECT 1 FROM monitor m WHERE m.run_id = r.run_id AND abs(epoch_us(m.ts) - epoch_us(r.ts)) < 5000000
)
