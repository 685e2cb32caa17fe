WITH c AS (
    SELECT run_id, path, mtime, substr(path, 6) AS name,
           NOT is_dir AND regexp_matches(path, '^logs/[^/]+$') AS cand
    FROM output_files
)
SELECT run_id,
       first(path ORDER BY mtime DESC, path DESC)
           FILTER (WHERE cand AND regexp_matches(name, '^.*monitor.*\.csv$')) AS gpu_monitoring,
       first(path ORDER BY mtime DESC, path DESC)
           FILTER (WHERE cand AND regexp_matches(name, '^concurrent_monitor.*\.csv$')) AS concurrent_monitoring,
       max(path) FILTER (WHERE cand AND path = 'logs/test_summary.txt') AS test_summary,
       max(path) FILTER (WHERE cand AND path = 'logs/nvenc1_process.log') AS nvenc1_log,
       max(path) FILTER (WHERE cand AND path = 'logs/nvenc2_process.log') AS nvenc2_log
FROM c GROUP BY run_id
