SELECT run_id, avg(total_streams) AS streams_mean, max(total_streams) AS streams_max,
       max(enc1_load) AS enc1_max, max(enc2_load) AS enc2_max
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t GROUP BY run_id
