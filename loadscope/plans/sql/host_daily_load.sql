SELECT r.host_id, CAST(timezone('UTC', t.ts) AS DATE) AS day, count(*) AS samples,
       count(DISTINCT t.run_id) AS runs, avg(t.gpu_util_pct) AS util_mean, max(t.total_streams) AS streams_max,
       max(t.temp_c) AS temp_max
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t JOIN runs r USING (run_id)
GROUP BY r.host_id, CAST(timezone('UTC', t.ts) AS DATE)
