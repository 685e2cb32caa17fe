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
)
SELECT run_id, encoder_id, ok, failed, mb, rate FROM success
