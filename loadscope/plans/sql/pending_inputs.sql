WITH wanted AS (
    SELECT run_id, video_duration_s, CAST(unnest(range(1, video_count + 1)) AS BIGINT) AS video_num
    FROM runs WHERE video_count BETWEEN 1 AND 1000
),
probes AS (
    SELECT run_id, path, duration_s FROM input_videos
    QUALIFY row_number() OVER (PARTITION BY run_id, path
                               ORDER BY probed_at DESC, duration_s DESC NULLS LAST, size_bytes DESC) = 1
),
verified AS (
    SELECT w.run_id, w.video_num, 'input/test_video_' || printf('%03d', w.video_num) || '.mp4' AS path,
           p.duration_s,
           CASE WHEN p.path IS NULL THEN 'missing'
                WHEN trunc(p.duration_s) = w.video_duration_s THEN 'valid'
                ELSE 'bad_duration' END AS status
    FROM wanted w
    LEFT JOIN probes p ON p.run_id = w.run_id
         AND p.path = 'input/test_video_' || printf('%03d', w.video_num) || '.mp4'
)
SELECT run_id, video_num, path,
       CASE WHEN status = 'bad_duration' THEN 'recreate' ELSE 'create' END AS action,
       CAST((video_num - 1) // 10 + 1 AS BIGINT) AS batch,
       CAST(1000 + 50 * (video_num - 1) AS BIGINT) AS tone_hz
FROM verified WHERE status <> 'valid'
