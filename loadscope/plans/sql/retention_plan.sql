WITH c AS (
    SELECT run_id, path, size_bytes,
           CASE WHEN starts_with(path, 'output/') THEN 'output'
                WHEN starts_with(path, 'logs/') THEN 'log'
                WHEN regexp_matches(path, '^input/(.*/)?test_video_[^/]*\.mp4$') THEN 'input'
                WHEN NOT contains(path, '/') AND regexp_matches(path,
                     '^(core\..*|.*\.tmp|.*\.temp|ffmpeg.*\.log|stream_.*\.log|\.DS_Store)$') THEN 'temp'
                ELSE 'other' END AS category
    FROM output_files WHERE NOT is_dir
)
SELECT run_id, path, size_bytes, category,
       CASE WHEN category IN ('output', 'log', 'input', 'temp') THEN 'delete' ELSE 'keep' END AS action
FROM c
