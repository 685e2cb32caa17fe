WITH cfg AS (
    SELECT run_id, host_id, CAST(CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END AS BIGINT) AS n, encoders,
           CAST(CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END AS BIGINT) * encoders AS expected
    FROM runs
),
playlists AS (
    SELECT DISTINCT run_id,
           CAST(regexp_extract(path, '^output/nvenc([0-9]+)/stream([0-9]+)/playlist\.m3u8$', 1) AS BIGINT) AS e,
           regexp_extract(path, '^output/nvenc([0-9]+)/stream([0-9]+)/playlist\.m3u8$', 2) AS digits
    FROM output_files
    WHERE NOT is_dir AND size_bytes > 0
      AND regexp_matches(path, '^output/nvenc([0-9]+)/stream([0-9]+)/playlist\.m3u8$')
),
owned AS (
    SELECT c.run_id, count(*) AS ok
    FROM cfg c
    JOIN playlists p ON p.run_id = c.run_id
    WHERE c.n >= 1
      AND TRY_CAST(p.digits AS BIGINT) BETWEEN 1 AND c.expected
      AND p.digits = printf('%03d', TRY_CAST(p.digits AS BIGINT))
      AND (TRY_CAST(p.digits AS BIGINT) - 1) // c.n + 1 = p.e
    GROUP BY c.run_id
),
audit AS (
    SELECT c.run_id, c.host_id, c.expected, CAST(coalesce(o.ok, 0) AS BIGINT) AS ok,
           CASE WHEN c.expected <> 0 THEN CAST((coalesce(o.ok, 0) * 100) // c.expected AS BIGINT) END AS rate_pct
    FROM cfg c LEFT JOIN owned o USING (run_id)
),
speed_tokens AS (
    SELECT run_id, encoder_id, unnest(regexp_extract_all(line, 'speed=\s*([0-9.]+)x', 1)) AS tok
    FROM log_lines
),
speed_valid AS (
    SELECT run_id, encoder_id,
           CASE WHEN regexp_matches(tok, '^([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(tok AS DOUBLE) END AS v, tok
    FROM speed_tokens
),
speed_agg AS (
    SELECT run_id, encoder_id, count(v) AS n, avg(v) AS mean, max(v) AS mx, min(v) AS mn,
           count_if(v IS NULL) AS bad
    FROM speed_valid GROUP BY run_id, encoder_id
),
log_keys AS (SELECT DISTINCT run_id, encoder_id FROM log_lines),
speed AS (
    SELECT k.run_id, k.encoder_id, CAST(coalesce(a.n, 0) AS BIGINT) AS speed_n,
           coalesce(a.mean, 0.0) AS speed_mean, coalesce(a.mx, 0.0) AS speed_max, coalesce(a.mn, 0.0) AS speed_min,
           CAST(coalesce(a.bad, 0) AS BIGINT) AS bad_tokens
    FROM log_keys k LEFT JOIN speed_agg a USING (run_id, encoder_id)
),
tel AS (
    SELECT run_id, max(vram_used_mb) AS vram, max(temp_c) AS temp, sum(enc1_load) AS e1,
           sum(enc1_load + enc2_load) AS both_loads
    FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t GROUP BY run_id
),
sp AS (SELECT run_id, min(speed_mean) AS speed FROM speed GROUP BY run_id),
j AS (
    SELECT r.run_id, a.rate_pct, a.expected, a.ok, sp.speed, tel.vram, tel.temp, tel.e1, tel.both_loads
    FROM runs r LEFT JOIN audit a USING (run_id) LEFT JOIN sp USING (run_id) LEFT JOIN tel USING (run_id)
),
c AS (
    SELECT run_id, 'success' AS criterion, CAST(rate_pct AS DOUBLE) AS value, rate_pct >= 95 AS passed FROM j
    UNION ALL SELECT run_id, 'speed', speed, speed >= 1 FROM j
    UNION ALL SELECT run_id, 'vram', CAST(vram AS DOUBLE), vram < 20480 FROM j
    UNION ALL SELECT run_id, 'temperature', CAST(temp AS DOUBLE), temp < 85 FROM j
    UNION ALL SELECT run_id, 'errors',
        CASE WHEN expected <> 0 THEN 100 * CAST(expected - ok AS DOUBLE) / expected END,
        CASE WHEN expected <> 0 THEN 100 * CAST(expected - ok AS DOUBLE) / expected END < 1 FROM j
    UNION ALL SELECT run_id, 'balance',
        CASE WHEN both_loads <> 0 THEN 100 * CAST(e1 AS DOUBLE) / both_loads END,
        CASE WHEN both_loads <> 0 THEN 100 * CAST(e1 AS DOUBLE) / both_loads END BETWEEN 45 AND 55 FROM j
)
SELECT run_id, criterion, value, coalesce(passed, false) AS passed FROM c
