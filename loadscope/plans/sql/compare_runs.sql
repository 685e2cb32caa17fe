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
g AS (SELECT gr.run_id, lower(trim(r.mode)) AS mode_group, gr.total_score FROM graded gr JOIN runs r USING (run_id))
SELECT run_id, mode_group, total_score,
       CAST(dense_rank() OVER (PARTITION BY mode_group ORDER BY total_score DESC) AS BIGINT) AS rank,
       CAST(max(total_score) OVER (PARTITION BY mode_group) - total_score AS BIGINT) AS gap,
       CAST(count(*) OVER (PARTITION BY mode_group) AS BIGINT) AS runs_in_mode
FROM g
