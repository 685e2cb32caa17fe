WITH cfg AS (
    SELECT run_id, host_id, CAST(CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END AS BIGINT) AS n, encoders,
           CAST(CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END AS BIGINT) * encoders AS expected
    FROM runs
),
playlists AS (
    SELECT DISTINCT run_id,
           CAST(regexp_extract(path, '^output/nvenc([0-9]+)/stream([0-9]+)/playlist\.m3u8$', 1) AS BIGINT) AS e,
           regexp_extract(path, '^output/nvenc([0-9]+)/stream([0-9]+)/playlist\.m3u8$', 2) AS digits
    FROM output_files
    WHERE NOT is_dir AND size_bytes > 0
      AND regexp_matches(path, '^output/nvenc([0-9]+)/stream([0-9]+)/playlist\.m3u8$')
),
owned AS (
    SELECT c.run_id, count(*) AS ok
    FROM cfg c
    JOIN playlists p ON p.run_id = c.run_id
    WHERE c.n >= 1
      AND TRY_CAST(p.digits AS BIGINT) BETWEEN 1 AND c.expected
      AND p.digits = printf('%03d', TRY_CAST(p.digits AS BIGINT))
      AND (TRY_CAST(p.digits AS BIGINT) - 1) // c.n + 1 = p.e
    GROUP BY c.run_id
),
audit AS (
    SELECT c.run_id, c.host_id, c.expected, CAST(coalesce(o.ok, 0) AS BIGINT) AS ok,
           CASE WHEN c.expected <> 0 THEN CAST((coalesce(o.ok, 0) * 100) // c.expected AS BIGINT) END AS rate_pct
    FROM cfg c LEFT JOIN owned o USING (run_id)
),
out_bytes AS (
    SELECT run_id, sum(CASE WHEN NOT is_dir AND starts_with(path, 'output/') THEN size_bytes ELSE 0 END) AS bytes
    FROM output_files GROUP BY run_id
),
logs AS (
    SELECT run_id,
           max(size_bytes) FILTER (WHERE path = 'logs/nvenc1_process.log') AS l1,
           max(size_bytes) FILTER (WHERE path = 'logs/nvenc2_process.log') AS l2
    FROM output_files WHERE NOT is_dir GROUP BY run_id
),
points AS (SELECT run_id, count(*) AS n FROM runner_samples GROUP BY run_id)
SELECT r.run_id, CAST(CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END AS BIGINT) AS streams_per_encoder, CAST((CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END) * r.encoders AS BIGINT) AS total_streams,
       r.duration_s, coalesce(trim(r.resolution), '1280x720') AS resolution, CAST(coalesce(r.fps, 30) AS BIGINT) AS fps,
       coalesce(r.bitrate, '2M') AS bitrate, a.ok, a.expected, a.rate_pct,
       CAST(coalesce(b.bytes, 0) AS BIGINT) AS output_bytes, l.l1 AS nvenc1_log_bytes, l.l2 AS nvenc2_log_bytes,
       CAST(coalesce(p.n, 0) AS BIGINT) AS gpu_data_points
FROM runs r JOIN audit a USING (run_id) LEFT JOIN out_bytes b USING (run_id) LEFT JOIN logs l USING (run_id)
LEFT JOIN points p USING (run_id)
