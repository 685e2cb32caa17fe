WITH p AS (
    SELECT lower(trim(h.gpu_name)) AS gpu_model, CAST(t.total_streams AS DOUBLE) AS x,
           CAST(t.vram_used_mb AS DOUBLE) AS y
    FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t JOIN runs r USING (run_id) JOIN hosts h ON h.host_id = r.host_id
    WHERE t.vram_used_mb IS NOT NULL
),
f AS (
    SELECT gpu_model, count(*) AS samples, covar_pop(x, y) AS cov, var_pop(x) AS var, avg(x) AS mx, avg(y) AS my
    FROM p GROUP BY gpu_model
)
SELECT gpu_model, samples,
       CASE WHEN var <> 0 THEN cov / var END AS slope_mb,
       CASE WHEN var <> 0 THEN my - cov / var * mx END AS intercept_mb,
       CASE WHEN var <> 0 THEN cov / var > 170 END AS over_budget
FROM f
