WITH capacity AS (
    SELECT r.run_id, r.host_id, CAST((CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END) * r.encoders AS BIGINT) AS streams,
           CASE WHEN h.host_id IS NULL THEN false
                ELSE h.vram_free_mb >= 170 * ((CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END) * r.encoders) END AS vram_ok,
           CASE WHEN h.host_id IS NULL THEN false
                ELSE h.disk_free_kb >= 20480 * r.video_count AND h.disk_free_kb > 25600 * r.max_streams END AS disk_ok,
           CASE WHEN h.host_id IS NULL THEN CAST([] AS VARCHAR[])
                ELSE list_filter([CASE WHEN h.ram_kb < 16777216 THEN 'ram' END,
                                  CASE WHEN h.vram_total_mb < 20000 THEN 'vram_total' END,
                                  CASE WHEN h.gpu_name IS NULL OR NOT contains(h.gpu_name, 'K90')
                                       THEN 'gpu_model' END], lambda v: v IS NOT NULL) END AS warnings
    FROM runs r LEFT JOIN hosts h ON h.host_id = r.host_id
)
SELECT run_id, host_id, streams, vram_ok, disk_ok, vram_ok AND disk_ok AS passes, warnings FROM capacity
