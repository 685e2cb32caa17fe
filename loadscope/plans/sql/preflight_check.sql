WITH validated AS (
    SELECT run_id, CAST(CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END AS BIGINT) AS streams_per_encoder,
           list_filter([
               CASE WHEN NOT coalesce(mode IN ('conservative', 'standard', 'aggressive', 'maximum'), false)
                         AND NOT (streams_per_encoder BETWEEN 1 AND 100) THEN 'streams' END,
               CASE WHEN duration_s < 0 THEN 'duration' END,
               CASE WHEN start_stream < 1 OR end_stream < 1 OR start_stream > end_stream THEN 'stream_range' END,
               CASE WHEN NOT (video_count BETWEEN 1 AND 1000) THEN 'videos' END,
               CASE WHEN NOT (video_duration_s BETWEEN 10 AND 3600) THEN 'video_length' END,
               CASE WHEN NOT (max_streams BETWEEN 10 AND 1000) THEN 'prepared' END
           ], lambda v: v IS NOT NULL) AS violations
    FROM runs
), capacity AS (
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
), eligible AS (
    SELECT run_id, encoders, video_duration_s, CAST(CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END AS BIGINT) AS n FROM runs
    WHERE (CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END) BETWEEN 1 AND 100 AND encoders >= 1
),
streams AS (
    SELECT run_id, n, video_duration_s, CAST(unnest(range(1, n * encoders + 1)) AS BIGINT) AS stream_id
    FROM eligible
),
manifest AS (
    SELECT run_id, stream_id, CAST((stream_id - 1) // n + 1 AS BIGINT) AS encoder_id,
           CAST(video_duration_s AS BIGINT) AS video_duration_s, n,
           'input/test_video_' || printf('%03d', stream_id) || '.mp4' AS input_path,
           printf('output/nvenc%d/stream%03d/playlist.m3u8', (stream_id - 1) // n + 1, stream_id) AS playlist_path,
           printf('output/nvenc%d/stream%03d/segment_%%03d.ts', (stream_id - 1) // n + 1, stream_id)
               AS segment_pattern
    FROM streams
),
missing AS (
    SELECT m.run_id, m.stream_id, m.encoder_id, m.input_path FROM manifest m
    WHERE NOT EXISTS (SELECT 1 FROM input_videos v WHERE v.run_id = m.run_id AND v.path = m.input_path)
),
miss AS (SELECT run_id, count(*) AS m FROM missing GROUP BY run_id)
SELECT v.run_id, CAST(len(v.violations) AS BIGINT) AS violation_count,
       c.vram_ok AND c.disk_ok AS capacity_pass,
       CAST(coalesce(m.m, 0) AS BIGINT) AS missing_inputs,
       len(v.violations) = 0 AND (c.vram_ok AND c.disk_ok) AND coalesce(m.m, 0) = 0 AS ready
FROM validated v JOIN capacity c USING (run_id) LEFT JOIN miss m USING (run_id)
