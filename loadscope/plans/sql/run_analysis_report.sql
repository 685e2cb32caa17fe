WITH dirs AS (
    SELECT run_id, CAST(substr(path, 13, 1) AS BIGINT) AS encoder_id, substr(path, 15) AS dir_name, path
    FROM output_files
    WHERE is_dir AND regexp_matches(path, '^output/nvenc[12]/stream[^/]*$')
),
files AS (SELECT run_id, path, size_bytes FROM output_files WHERE NOT is_dir),
below AS (
    SELECT d.run_id, d.path, sum(f.size_bytes) AS bytes
    FROM dirs d JOIN files f ON f.run_id = d.run_id AND starts_with(f.path, d.path || '/')
    GROUP BY d.run_id, d.path
),
status AS (
    SELECT d.run_id, d.encoder_id, d.dir_name,
           CASE WHEN regexp_matches(substr(d.dir_name, 7), '^[0-9]+$')
                THEN TRY_CAST(substr(d.dir_name, 7) AS BIGINT) END AS stream_id,
           p.size_bytes AS playlist_bytes,
           coalesce(p.size_bytes > 0, false) AS ok,
           CAST(coalesce(b.bytes, 0) AS BIGINT) AS dir_bytes
    FROM dirs d
    LEFT JOIN files p ON p.run_id = d.run_id AND p.path = d.path || '/playlist.m3u8'
    LEFT JOIN below b ON b.run_id = d.run_id AND b.path = d.path
),
spine AS (SELECT run_id, CAST(e AS BIGINT) AS encoder_id FROM runs CROSS JOIN (VALUES (1), (2)) v(e)),
per_encoder AS (
    SELECT run_id, encoder_id, count_if(ok) AS ok, count_if(NOT ok) AS failed,
           sum(CASE WHEN ok THEN dir_bytes ELSE 0 END) AS ok_bytes
    FROM status GROUP BY run_id, encoder_id
),
success AS (
    SELECT s.run_id, s.encoder_id,
           CAST(coalesce(p.ok, 0) AS BIGINT) AS ok,
           CAST(coalesce(p.failed, 0) AS BIGINT) AS failed,
           CAST(coalesce(p.ok_bytes, 0) AS DOUBLE) / 1048576 AS mb,
           CASE WHEN coalesce(p.ok, 0) + coalesce(p.failed, 0) > 0
                THEN 100 * CAST(p.ok AS DOUBLE) / (p.ok + p.failed) ELSE 0.0 END AS rate
    FROM spine s LEFT JOIN per_encoder p USING (run_id, encoder_id)
),
stats AS (
    SELECT run_id, avg(gpu_util_pct) AS util_mean, max(total_streams) AS streams_max, max(temp_c) AS temp_max
    FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t GROUP BY run_id
),
success_mean AS (
    SELECT run_id,
           (max(CASE WHEN encoder_id = 1 THEN rate END) + max(CASE WHEN encoder_id = 2 THEN rate END)) / 2
               AS success_mean
    FROM success GROUP BY run_id
),
scored AS (
    SELECT r.run_id, s.util_mean, m.success_mean, s.streams_max, s.temp_max,
           CAST(CASE WHEN s.util_mean >= 80 THEN 25 WHEN s.util_mean >= 60 THEN 20 WHEN s.util_mean >= 40 THEN 15
                     WHEN s.util_mean >= 20 THEN 10 ELSE 0 END AS BIGINT) AS util_score,
           CAST(CASE WHEN m.success_mean >= 95 THEN 35 WHEN m.success_mean >= 90 THEN 30
                     WHEN m.success_mean >= 80 THEN 25 WHEN m.success_mean >= 70 THEN 20 ELSE 0 END AS BIGINT)
               AS success_score,
           CAST(CASE WHEN s.streams_max >= 100 THEN 25 WHEN s.streams_max >= 75 THEN 20
                     WHEN s.streams_max >= 50 THEN 15 WHEN s.streams_max >= 25 THEN 10 ELSE 0 END AS BIGINT)
               AS streams_score,
           CAST(CASE WHEN s.temp_max <= 75 THEN 15 WHEN s.temp_max <= 80 THEN 12
                     WHEN s.temp_max <= 85 THEN 8 ELSE 0 END AS BIGINT) AS temp_score
    FROM runs r LEFT JOIN stats s USING (run_id) LEFT JOIN success_mean m USING (run_id)
),
grades AS (
    SELECT *, util_score + success_score + streams_score + temp_score AS total_score
    FROM scored
),
graded AS (
    SELECT run_id, util_mean, success_mean, streams_max, temp_max, util_score, success_score, streams_score,
           temp_score, total_score,
           CASE WHEN total_score >= 90 THEN 'A+' WHEN total_score >= 80 THEN 'A' WHEN total_score >= 70 THEN 'B+'
                WHEN total_score >= 60 THEN 'B' WHEN total_score >= 50 THEN 'C' ELSE 'D' END AS grade
    FROM grades
),
speed_tokens AS (
    SELECT run_id, encoder_id, unnest(regexp_extract_all(line, 'speed=\s*([0-9.]+)x', 1)) AS tok
    FROM log_lines
),
speed_valid AS (
    SELECT run_id, encoder_id,
           CASE WHEN regexp_matches(tok, '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(tok AS DOUBLE) END AS v, tok
    FROM speed_tokens
),
speed_agg AS (
    SELECT run_id, encoder_id, count(v) AS n, avg(v) AS mean, max(v) AS mx, min(v) AS mn,
           count_if(v IS NULL) AS bad
    FROM speed_valid GROUP BY run_id, encoder_id
),
log_keys AS (SELECT DISTINCT run_id, encoder_id FROM log_lines),
speed AS (
    SELECT k.run_id, k.encoder_id, CAST(coalesce(a.n, 0) AS BIGINT) AS speed_n,
           coalesce(a.mean, 0.0) AS speed_mean, coalesce(a.mx, 0.0) AS speed_max, coalesce(a.mn, 0.0) AS speed_min,
           CAST(coalesce(a.bad, 0) AS BIGINT) AS bad_tokens
    FROM log_keys k LEFT JOIN speed_agg a USING (run_id, encoder_id)
),
drops AS (
    SELECT run_id, encoder_id,
           CAST(coalesce(max(list_max(list_transform(regexp_extract_all(line, 'drop=\s*([0-9]+)', 1),
                                                     lambda x: TRY_CAST(x AS BIGINT)))), 0) AS BIGINT) AS drop_max
    FROM log_lines GROUP BY run_id, encoder_id
),
health AS (
    SELECT l.run_id, l.encoder_id,
           bool_or(contains(lower(l.line), 'error') OR contains(lower(l.line), 'failed')) AS has_errors,
           CAST(sum((length(lower(l.line)) - length(replace(lower(l.line), 'warning', ''))) // 7) AS BIGINT)
               AS warnings
    FROM log_lines l GROUP BY l.run_id, l.encoder_id
),
tel AS (
    SELECT run_id, count(*) AS samples, avg(gpu_util_pct) AS util_mean, max(gpu_util_pct) AS util_max,
           min(gpu_util_pct) AS util_min, stddev_samp(gpu_util_pct) AS util_std,
           avg(vram_used_mb) AS vram_mean_mb, max(vram_used_mb) AS vram_max_mb, avg(temp_c) AS temp_mean,
           max(temp_c) AS temp_max, avg(power_w) AS power_mean, max(power_w) AS power_max,
           avg(total_streams) AS streams_mean, max(total_streams) AS streams_max
    FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t GROUP BY run_id
),
ob AS (
    SELECT run_id, sum(CASE WHEN NOT is_dir AND starts_with(path, 'output/') THEN size_bytes ELSE 0 END) AS bytes
    FROM output_files GROUP BY run_id
)
SELECT r.run_id, CAST(coalesce(t.samples, 0) AS BIGINT) AS samples, t.util_mean, t.util_max, t.util_min, t.util_std,
       t.vram_mean_mb, t.vram_max_mb, t.temp_mean, t.temp_max, t.power_mean, t.power_max, t.streams_mean,
       t.streams_max,
       s1.ok AS enc1_ok, s1.failed AS enc1_failed, s1.rate AS enc1_rate,
       s2.ok AS enc2_ok, s2.failed AS enc2_failed, s2.rate AS enc2_rate,
       h1.has_errors AS enc1_has_errors, h2.has_errors AS enc2_has_errors,
       h1.warnings AS enc1_warnings, h2.warnings AS enc2_warnings,
       sp1.speed_mean AS enc1_speed_mean, sp2.speed_mean AS enc2_speed_mean,
       d1.drop_max AS enc1_drop_max, d2.drop_max AS enc2_drop_max,
       CAST(coalesce(ob.bytes, 0) AS DOUBLE) / 1048576 AS output_mb,
       g.total_score, g.grade
FROM runs r
LEFT JOIN tel t USING (run_id)
LEFT JOIN success s1 ON s1.run_id = r.run_id AND s1.encoder_id = 1
LEFT JOIN success s2 ON s2.run_id = r.run_id AND s2.encoder_id = 2
LEFT JOIN health h1 ON h1.run_id = r.run_id AND h1.encoder_id = 1
LEFT JOIN health h2 ON h2.run_id = r.run_id AND h2.encoder_id = 2
LEFT JOIN speed sp1 ON sp1.run_id = r.run_id AND sp1.encoder_id = 1
LEFT JOIN speed sp2 ON sp2.run_id = r.run_id AND sp2.encoder_id = 2
LEFT JOIN drops d1 ON d1.run_id = r.run_id AND d1.encoder_id = 1
LEFT JOIN drops d2 ON d2.run_id = r.run_id AND d2.encoder_id = 2
LEFT JOIN ob ON ob.run_id = r.run_id
LEFT JOIN graded g ON g.run_id = r.run_id
