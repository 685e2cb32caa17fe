WITH t AS (SELECT DISTINCT ON (run_id, sample_seq) * FROM telemetry),
last AS (SELECT run_id, max(sample_seq) AS seq FROM t GROUP BY run_id)
SELECT t.run_id, max(t.playlists) AS playlists_max, max(t.segments) AS segments_max,
       max(CASE WHEN t.sample_seq = l.seq THEN t.output_mb END) AS final_output_mb
FROM t JOIN last l USING (run_id)
GROUP BY t.run_id
