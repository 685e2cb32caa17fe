WITH eligible AS (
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
)
SELECT * FROM missing
