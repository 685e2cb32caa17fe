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
)
SELECT run_id, sample_seq, timezone('UTC', ts) AS ts, valid, gpu_name, vram_total_mb, vram_used_mb, vram_free_mb,
       gpu_util_pct, mem_util_pct, temp_c, power_w, gpu_clock_mhz, memory_clock_mhz, vram_pct
FROM gpu
