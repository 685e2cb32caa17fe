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
),
apps_lines2 AS (
    SELECT row_number() OVER () AS probe_row, run_id, payload FROM gpu_probes WHERE kind = 'apps' AND payload IS NOT NULL
),
apps_split AS (
    SELECT probe_row, run_id, regexp_replace(unnest(string_split(payload, chr(10))), '^\s+|\s+$', '', 'g') AS line FROM apps_lines2
),
apps_kept AS (
    SELECT probe_row, run_id, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
    FROM apps_split WHERE line <> '' AND len(string_split(line, ',')) >= 3
),
apps_voided AS (
    SELECT run_id, count(*) AS n FROM (
        SELECT probe_row, run_id FROM apps_kept GROUP BY probe_row, run_id
        HAVING bool_or(NOT coalesce(regexp_matches(f[1], '^[+-]?[0-9]+$') AND regexp_matches(f[3], '^[+-]?[0-9]+$'), false))
    ) GROUP BY run_id
),
per_run AS (
    SELECT run_id, count_if(kind = 'gpu') AS gpu_total, count_if(payload IS NULL) AS null_payloads
    FROM gpu_probes GROUP BY run_id
),
gpu_q AS (SELECT run_id, count_if(valid) AS gpu_valid, count_if(util_na) AS gpu_na_util FROM gpu GROUP BY run_id),
enc_q AS (SELECT run_id, count_if(NOT ok) AS encoder_zeroed FROM enc_parsed GROUP BY run_id)
SELECT p.run_id, CAST(p.gpu_total AS BIGINT) AS gpu_total, CAST(coalesce(g.gpu_valid, 0) AS BIGINT) AS gpu_valid,
       CAST(coalesce(g.gpu_na_util, 0) AS BIGINT) AS gpu_na_util,
       CAST(coalesce(e.encoder_zeroed, 0) AS BIGINT) AS encoder_zeroed,
       CAST(coalesce(a.n, 0) AS BIGINT) AS apps_voided, CAST(p.null_payloads AS BIGINT) AS null_payloads
FROM per_run p LEFT JOIN gpu_q g USING (run_id) LEFT JOIN enc_q e USING (run_id)
LEFT JOIN apps_voided a USING (run_id)
