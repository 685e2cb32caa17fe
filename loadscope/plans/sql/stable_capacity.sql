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
lv AS (
    SELECT host_id, expected, min(rate_pct) AS level_rate FROM audit WHERE rate_pct IS NOT NULL
    GROUP BY host_id, expected
),
f AS (SELECT host_id, count(*) AS levels, min(expected) FILTER (WHERE level_rate < 95) AS failure_streams
      FROM lv GROUP BY host_id)
SELECT f.host_id, CAST(f.levels AS BIGINT) AS levels, CAST(f.failure_streams AS BIGINT) AS failure_streams,
       CAST(max(lv.expected) FILTER (WHERE lv.level_rate >= 95
            AND (f.failure_streams IS NULL OR lv.expected < f.failure_streams)) AS BIGINT) AS stable_streams
FROM f JOIN lv USING (host_id)
GROUP BY f.host_id, f.levels, f.failure_streams
