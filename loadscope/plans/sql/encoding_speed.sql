WITH speed_tokens AS (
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
)
SELECT run_id, encoder_id, speed_n, speed_mean, speed_max, speed_min, bad_tokens FROM speed
