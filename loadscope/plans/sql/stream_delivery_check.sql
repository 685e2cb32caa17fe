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
playable AS (
    SELECT m.run_id, m.stream_id, m.encoder_id, replace(m.playlist_path, '/playlist.m3u8', '') AS dir
    FROM manifest m JOIN output_files f ON f.run_id = m.run_id AND f.path = m.playlist_path
    WHERE NOT f.is_dir AND f.size_bytes > 0
),
segments AS (
    SELECT run_id, regexp_extract(path, '^(output/nvenc[12]/stream[^/]*)/segment_([0-9]+)\.ts$', 1) AS dir, size_bytes,
           epoch_us(mtime) / 1000000 AS made,
           TRY_CAST(regexp_extract(path, '^(output/nvenc[12]/stream[^/]*)/segment_([0-9]+)\.ts$', 2) AS BIGINT) AS number
    FROM output_files WHERE NOT is_dir AND regexp_matches(path, '^output/nvenc[12]/stream[^/]*/segment_[0-9]+\.ts$')
),
ordered AS (
    SELECT *, max(number) OVER (PARTITION BY run_id, dir) AS last, made - lag(made) OVER (PARTITION BY run_id, dir ORDER BY made) AS gap
    FROM segments
),
found AS (
    SELECT run_id, dir, count(*) AS segments, avg(size_bytes) FILTER (number < last) AS mean, max(size_bytes) FILTER (number < last) AS peak,
           max(gap) AS longest_gap_s, max(made) - min(made) AS span
    FROM ordered GROUP BY run_id, dir
)
SELECT p.run_id, p.stream_id, p.encoder_id, coalesce(f.segments, 0) AS segments, j.bitrate_kbps AS target_kbps,
       f.mean * 8 / 1000 / nullif(j.segment_s, 0) AS mean_kbps, f.peak * 8 / 1000 / nullif(j.segment_s, 0) AS peak_kbps,
       100 * (f.mean * 8 / 1000 / nullif(j.segment_s, 0) - j.bitrate_kbps) / nullif(j.bitrate_kbps, 0) AS deviation_pct,
       f.longest_gap_s, (f.segments - 1) * j.segment_s / nullif(f.span, 0) AS speed
FROM playable p JOIN jobs j ON j.run_id = p.run_id AND j.stream_id = p.stream_id
LEFT JOIN found f ON f.run_id = p.run_id AND f.dir = p.dir
