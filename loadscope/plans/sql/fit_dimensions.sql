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
cfg AS (
    SELECT run_id, coalesce(trim(resolution), '1280x720') AS res, CAST(coalesce(fps, 30) AS BIGINT) AS fps,
           coalesce(preset, 'p4') AS preset, trim(coalesce(bitrate, '2M')) AS br,
           CAST(coalesce(segment_s, 6) AS BIGINT) AS segment_s
    FROM runs
),
dims AS (
    SELECT *, string_split_regex(res, '[xX]') AS parts,
           CASE WHEN regexp_matches(br, '^([0-9]+(\.[0-9]+)?)([kKmM])$')
                THEN CAST(trunc(CAST(regexp_extract(br, '^([0-9]+(\.[0-9]+)?)([kKmM])$', 1) AS DOUBLE)
                          * CASE WHEN lower(right(br, 1)) = 'm' THEN 1000 ELSE 1 END) AS BIGINT) END AS kbps
    FROM cfg
),
jobs AS (
    SELECT m.run_id, m.stream_id, m.encoder_id,
           CAST(m.stream_id - 1 - (m.encoder_id - 1) * m.n AS BIGINT) AS input_index,
           CASE WHEN len(d.parts) = 2 AND regexp_matches(trim(d.parts[1]), '^[0-9]+$')
                     AND regexp_matches(trim(d.parts[2]), '^[0-9]+$') THEN TRY_CAST(trim(d.parts[1]) AS BIGINT) END AS width,
           CASE WHEN len(d.parts) = 2 AND regexp_matches(trim(d.parts[1]), '^[0-9]+$')
                     AND regexp_matches(trim(d.parts[2]), '^[0-9]+$') THEN TRY_CAST(trim(d.parts[2]) AS BIGINT) END AS height,
           d.fps, d.preset, d.kbps AS bitrate_kbps, d.kbps AS maxrate_kbps, 4 * d.kbps AS bufsize_kbps, d.segment_s
    FROM manifest m JOIN dims d USING (run_id)
),
latest AS (
    SELECT run_id, stream_id, width, height FROM input_videos
    QUALIFY row_number() OVER (PARTITION BY run_id, stream_id
                               ORDER BY probed_at DESC, duration_s DESC NULLS LAST, size_bytes DESC) = 1
)
SELECT j.run_id, j.stream_id, l.width AS in_width, l.height AS in_height,
       CAST(CASE WHEN l.width * j.height <= l.height * j.width THEN (l.width * j.height) // l.height
                 ELSE j.width END AS BIGINT) AS out_width,
       CAST(CASE WHEN l.width * j.height <= l.height * j.width THEN j.height
                 ELSE (l.height * j.width) // l.width END AS BIGINT) AS out_height
FROM jobs j JOIN latest l USING (run_id, stream_id)
WHERE j.width IS NOT NULL AND j.height IS NOT NULL AND l.width > 0 AND l.height > 0
