WITH t AS (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry),
levels(metric, warning, critical) AS (
    VALUES ('vram', 18432, 20480), ('cpu', 80, 95), ('temp', 80, 85), ('host_mem', 90, 90)
),
readings AS (
    SELECT run_id, sample_seq, ts, total_streams, metric, value, value >= warning AS alert, value >= critical AS critical
    FROM (
        SELECT run_id, sample_seq, ts, total_streams, unnest(['vram', 'cpu', 'temp', 'host_mem']) AS metric,
               unnest([CAST(vram_used_mb AS DOUBLE), cpu_pct, CAST(temp_c AS DOUBLE), host_mem_pct]) AS value
        FROM t
    ) JOIN levels USING (metric)
    WHERE value IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT alert) OVER (PARTITION BY run_id, metric ORDER BY sample_seq) AS quiet FROM readings
),
incidents AS (
    SELECT run_id, metric, min(sample_seq) AS first_seq, max(sample_seq) AS last_seq, min_by(ts, sample_seq) AS started_at,
           max_by(ts, sample_seq) AS ended_at, count(*) AS samples, max(value) AS peak, bool_or(critical) AS any_critical,
           min_by(total_streams, sample_seq) AS streams, min(sample_seq) FILTER (critical) AS critical_seq
    FROM numbered WHERE alert GROUP BY run_id, metric, quiet
)
SELECT run_id, metric, first_seq, last_seq, timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at,
       samples, peak, CASE WHEN any_critical THEN 'critical' ELSE 'warning' END AS level, streams,
       coalesce(critical_seq = min(critical_seq) OVER (PARTITION BY run_id), false) AS aborts
FROM incidents
