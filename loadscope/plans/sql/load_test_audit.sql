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
out_bytes AS (
    SELECT run_id, sum(CASE WHEN NOT is_dir AND starts_with(path, 'output/') THEN size_bytes ELSE 0 END) AS bytes
    FROM output_files GROUP BY run_id
),
samples AS (SELECT run_id, count(DISTINCT sample_seq) AS n FROM telemetry GROUP BY run_id)
SELECT a.run_id, a.expected, a.ok, a.rate_pct,
       CASE WHEN a.rate_pct >= 95 THEN 'PASSED' WHEN a.rate_pct IS NOT NULL THEN 'MARGINAL' END AS verdict,
       CASE WHEN a.rate_pct >= 95 THEN 'Excellent' WHEN a.rate_pct >= 85 THEN 'Good'
            WHEN a.rate_pct IS NOT NULL THEN 'Poor' END AS tier,
       CAST(coalesce(b.bytes, 0) AS DOUBLE) / 1048576 AS output_mb,
       CAST(coalesce(s.n, 0) AS BIGINT) AS samples
FROM audit a LEFT JOIN out_bytes b USING (run_id) LEFT JOIN samples s USING (run_id)
