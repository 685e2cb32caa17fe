WITH t AS (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry),
timed AS (SELECT *, (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY run_id)) // 60000000 AS minute FROM t),
minutes AS (
    SELECT run_id, minute, count(*) AS samples, avg(total_streams) AS streams_mean, avg(gpu_util_pct) AS util_mean,
           avg(gpu_clock_mhz) AS clock_mean, max(temp_c) AS temp_max, max(vram_used_mb) AS vram_max_mb,
           avg(host_mem_pct) AS host_mem_mean, avg(encoder_avg_latency_ms) FILTER (encoder_avg_latency_ms <> 0) AS latency_mean
    FROM timed GROUP BY run_id, minute
),
best AS (SELECT *, max(clock_mean) OVER (PARTITION BY run_id ORDER BY minute) AS best FROM minutes)
SELECT run_id, minute, samples, streams_mean, util_mean, clock_mean,
       CASE WHEN best <> 0 THEN 100 * (best - clock_mean) / best END AS clock_loss_pct, temp_max, vram_max_mb, host_mem_mean,
       latency_mean
FROM best
