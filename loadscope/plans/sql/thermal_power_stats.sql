SELECT run_id, avg(temp_c) AS temp_mean, max(temp_c) AS temp_max,
       avg(power_w) AS power_mean, max(power_w) AS power_max
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t GROUP BY run_id
