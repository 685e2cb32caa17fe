SELECT run_id, sample_seq,
       CAST(coalesce(list_max(cpu_cores_usage), 0) AS DOUBLE) AS busiest_core_pct,
       CAST(coalesce(load_average[1], 0) AS DOUBLE) AS load_1m,
       CAST(coalesce(load_average[2], 0) AS DOUBLE) AS load_5m,
       CAST(coalesce(load_average[3], 0) AS DOUBLE) AS load_15m,
       cpu_pct, host_total_gb, host_used_gb, host_available_gb, host_mem_pct
FROM (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry) t
