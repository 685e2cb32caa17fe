WITH procs AS (
    SELECT run_id, sample_seq, ts, pid,
           CAST((length(cmd) - length(replace(cmd, ' -i ', ''))) // 4 AS BIGINT) AS input_streams,
           cpu_pct, rss_bytes / 1048576 AS memory_mb,
           (epoch_us(ts) - epoch_us(created_at)) / 1000000 AS runtime_s,
           CASE WHEN length(cmd) <= 200 THEN cmd ELSE substr(cmd, 1, 200) || '...' END AS cmdline_sample
    FROM (SELECT *, array_to_string(cmdline, ' ') AS cmd FROM process_samples
          WHERE name = 'ffmpeg' AND cmdline IS NOT NULL)
    WHERE contains(cmd, 'h264_nvenc')
),
ticks AS (SELECT DISTINCT run_id, sample_seq FROM process_samples),
slots AS (
    SELECT run_id, sample_seq, input_streams,
           row_number() OVER (PARTITION BY run_id, sample_seq ORDER BY pid) AS slot
    FROM procs
),
load_agg AS (
    SELECT run_id, sample_seq, sum(CASE WHEN slot = 1 THEN input_streams END) AS e1,
           sum(CASE WHEN slot = 2 THEN input_streams END) AS e2, sum(input_streams) AS tot, count(*) AS cnt
    FROM slots GROUP BY run_id, sample_seq
),
loads AS (
    SELECT t.run_id, t.sample_seq, CAST(coalesce(a.e1, 0) AS BIGINT) AS enc1_load,
           CAST(coalesce(a.e2, 0) AS BIGINT) AS enc2_load, CAST(coalesce(a.tot, 0) AS BIGINT) AS total_streams,
           CAST(coalesce(a.cnt, 0) AS BIGINT) AS process_count
    FROM ticks t LEFT JOIN load_agg a USING (run_id, sample_seq)
)
SELECT * FROM loads
