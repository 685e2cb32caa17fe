WITH gpu_fields AS (
    SELECT run_id, sample_seq, ts, payload,
           list_transform(string_split(payload, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
    FROM gpu_probes WHERE kind = 'gpu'
),
gpu_checked AS (
    SELECT *, coalesce(payload IS NOT NULL AND len(f) >= 11
               AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND regexp_matches(f[4], '^[+-]?[0-9]+$') AND regexp_matches(f[5], '^[+-]?[0-9]+$')
               AND TRY_CAST(f[3] AS BIGINT) <> 0
               AND (f[6] = '[N/A]' OR regexp_matches(f[6], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
               AND (f[7] = '[N/A]' OR regexp_matches(f[7], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
               AND (f[8] = '[N/A]' OR regexp_matches(f[8], '^[+-]?[0-9]+$'))
               AND (f[9] = '[N/A]' OR regexp_matches(f[9], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))
               AND (f[10] = '[N/A]' OR regexp_matches(f[10], '^[+-]?[0-9]+$'))
               AND (f[11] = '[N/A]' OR regexp_matches(f[11], '^[+-]?[0-9]+$')), false) AS valid
    FROM gpu_fields
),
gpu AS (
    SELECT run_id, sample_seq, ts, payload, valid, coalesce(valid AND f[6] = '[N/A]', false) AS util_na,
           CASE WHEN valid THEN f[2] END AS gpu_name,
           CASE WHEN valid THEN CAST(f[3] AS BIGINT) END AS vram_total_mb,
           CASE WHEN valid THEN CAST(f[4] AS BIGINT) END AS vram_used_mb,
           CASE WHEN valid THEN CAST(f[5] AS BIGINT) END AS vram_free_mb,
           CASE WHEN valid THEN CASE WHEN f[6] = '[N/A]' THEN 0.0 ELSE CAST(f[6] AS DOUBLE) END END AS gpu_util_pct,
           CASE WHEN valid THEN CASE WHEN f[7] = '[N/A]' THEN 0.0 ELSE CAST(f[7] AS DOUBLE) END END AS mem_util_pct,
           CASE WHEN valid THEN CASE WHEN f[8] = '[N/A]' THEN 0 ELSE CAST(f[8] AS BIGINT) END END AS temp_c,
           CASE WHEN valid THEN CASE WHEN f[9] = '[N/A]' THEN 0.0 ELSE CAST(f[9] AS DOUBLE) END END AS power_w,
           CASE WHEN valid THEN CASE WHEN f[10] = '[N/A]' THEN 0 ELSE CAST(f[10] AS BIGINT) END END AS gpu_clock_mhz,
           CASE WHEN valid THEN CASE WHEN f[11] = '[N/A]' THEN 0 ELSE CAST(f[11] AS BIGINT) END END
               AS memory_clock_mhz,
           CASE WHEN valid THEN 100 * CAST(f[4] AS DOUBLE) / CAST(f[3] AS BIGINT) END AS vram_pct
    FROM gpu_checked
), enc_fields AS (
    SELECT run_id, sample_seq, ts, payload,
           list_transform(string_split(payload, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
    FROM gpu_probes WHERE kind = 'encoder'
),
enc AS (
    SELECT run_id, sample_seq, ts, payload,
           coalesce(payload IS NOT NULL AND len(f) >= 3 AND regexp_matches(f[1], '^[+-]?[0-9]+$')
                    AND regexp_matches(f[2], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND regexp_matches(f[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) AS ok, f
    FROM enc_fields
),
enc_parsed AS (
    SELECT run_id, sample_seq, ts, payload, ok,
           CASE WHEN ok THEN CAST(f[1] AS BIGINT) ELSE 0 END AS encoder_sessions,
           CASE WHEN ok THEN CAST(f[2] AS DOUBLE) ELSE 0.0 END AS encoder_avg_fps,
           CASE WHEN ok THEN CAST(f[3] AS DOUBLE) ELSE 0.0 END AS encoder_avg_latency_ms
    FROM enc
), apps_rows AS (
    SELECT row_number() OVER () AS probe_row, run_id, sample_seq, ts, payload
    FROM gpu_probes WHERE kind = 'apps' AND payload IS NOT NULL
),
apps_lines AS (
    SELECT probe_row, run_id, sample_seq, ts, regexp_replace(unnest(string_split(payload, chr(10))), '^\s+|\s+$', '', 'g') AS line
    FROM apps_rows
),
apps_kept AS (
    SELECT probe_row, run_id, sample_seq, ts,
           list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
    FROM apps_lines WHERE line <> '' AND len(string_split(line, ',')) >= 3
),
apps_typed AS (
    SELECT probe_row, run_id, sample_seq, ts,
           CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS pid,
           f[2] AS process_name,
           CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS gpu_memory_mb
    FROM apps_kept
),
apps_bad AS (SELECT DISTINCT probe_row FROM apps_typed WHERE pid IS NULL OR gpu_memory_mb IS NULL),
apps AS (SELECT * FROM apps_typed WHERE probe_row NOT IN (SELECT probe_row FROM apps_bad)), procs AS (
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
),
probe_ticks AS (SELECT run_id, sample_seq, min(ts) AS ts FROM gpu_probes GROUP BY run_id, sample_seq),
gpu_pick AS (
    SELECT * FROM gpu WHERE valid
    QUALIFY row_number() OVER (PARTITION BY run_id, sample_seq ORDER BY ts, payload) = 1
),
enc_pick AS (
    SELECT * FROM enc_parsed
    QUALIFY row_number() OVER (PARTITION BY run_id, sample_seq ORDER BY ts, payload NULLS FIRST) = 1
),
apps_count AS (SELECT run_id, sample_seq, count(*) AS n FROM apps GROUP BY run_id, sample_seq)
SELECT t.run_id, t.sample_seq, timezone('UTC', t.ts) AS ts, g.gpu_name, g.vram_total_mb, g.vram_used_mb,
       g.gpu_util_pct, g.vram_pct, g.temp_c, g.power_w,
       CAST(coalesce(e.encoder_sessions, 0) AS BIGINT) AS encoder_sessions,
       coalesce(e.encoder_avg_fps, 0.0) AS encoder_avg_fps,
       coalesce(e.encoder_avg_latency_ms, 0.0) AS encoder_avg_latency_ms,
       CAST(coalesce(a.n, 0) AS BIGINT) AS compute_app_count,
       coalesce(l.process_count, 0) AS process_count, coalesce(l.enc1_load, 0) AS enc1_load,
       coalesce(l.enc2_load, 0) AS enc2_load, coalesce(l.total_streams, 0) AS total_streams
FROM probe_ticks t
LEFT JOIN gpu_pick g USING (run_id, sample_seq)
LEFT JOIN enc_pick e USING (run_id, sample_seq)
LEFT JOIN apps_count a USING (run_id, sample_seq)
LEFT JOIN loads l USING (run_id, sample_seq)
