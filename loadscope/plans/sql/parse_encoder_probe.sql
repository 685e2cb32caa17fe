WITH enc_fields AS (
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
)
SELECT run_id, sample_seq, timezone('UTC', ts) AS ts, encoder_sessions, encoder_avg_fps, encoder_avg_latency_ms
FROM enc_parsed
