WITH t AS (
    SELECT run_id, sample_seq,
           row_number() OVER (PARTITION BY run_id ORDER BY sample_seq) - 1 AS sample_idx,
           (epoch_us(ts) - min(epoch_us(ts)) OVER (PARTITION BY run_id)) / 1000000 AS elapsed_s,
           vram_used_mb, temp_c, power_w, enc1_load, enc2_load
    FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) d
),
long AS (
    SELECT run_id, sample_idx, elapsed_s, 'vram_used_mb' AS metric, CAST(vram_used_mb AS DOUBLE) AS value FROM t
    UNION ALL SELECT run_id, sample_idx, elapsed_s, 'temp_c', CAST(temp_c AS DOUBLE) FROM t
    UNION ALL SELECT run_id, sample_idx, elapsed_s, 'power_w', power_w FROM t
    UNION ALL SELECT run_id, sample_idx, elapsed_s, 'enc1_load', CAST(enc1_load AS DOUBLE) FROM t
    UNION ALL SELECT run_id, sample_idx, elapsed_s, 'enc2_load', CAST(enc2_load AS DOUBLE) FROM t
)
SELECT CAST(run_id AS BIGINT) AS run_id, CAST(sample_idx AS BIGINT) AS sample_idx, elapsed_s, metric, value
FROM long WHERE value IS NOT NULL
