WITH t AS (
    SELECT *, CASE WHEN vram_total_mb <> 0 THEN 100 * CAST(vram_used_mb AS DOUBLE) / vram_total_mb END AS pct
    FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) d
)
SELECT run_id, avg(vram_used_mb) AS vram_mean_mb, max(vram_used_mb) AS vram_max_mb,
       avg(pct) AS vram_pct_mean, max(pct) AS vram_pct_max
FROM t GROUP BY run_id
