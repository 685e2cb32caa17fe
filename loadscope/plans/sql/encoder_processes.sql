WITH procs AS (
    SELECT run_id, sample_seq, ts, pid,
           CAST((length(cmd) - length(replace(cmd, ' -i ', ''))) // 4 AS BIGINT) AS input_streams,
           cpu_pct, rss_bytes / 1048576 AS memory_mb,
           (epoch_us(ts) - epoch_us(created_at)) / 1000000 AS runtime_s,
           CASE WHEN length(cmd) <= 200 THEN cmd ELSE substr(cmd, 1, 200) || '...' END AS cmdline_sample
    FROM (SELECT *, array_to_string(cmdline, ' ') AS cmd FROM process_samples
          WHERE name = 'ffmpeg' AND cmdline IS NOT NULL)
    WHERE contains(cmd, 'h264_nvenc')
)
SELECT run_id, sample_seq, timezone('UTC', ts) AS ts, pid, input_streams, cpu_pct, memory_mb, runtime_s,
       cmdline_sample
FROM procs
