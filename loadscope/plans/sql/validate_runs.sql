WITH validated AS (
    SELECT run_id, CAST(CASE mode WHEN 'conservative' THEN 25 WHEN 'standard' THEN 50 WHEN 'aggressive' THEN 75 WHEN 'maximum' THEN 100 ELSE streams_per_encoder END AS BIGINT) AS streams_per_encoder,
           list_filter([
               CASE WHEN NOT coalesce(mode IN ('conservative', 'standard', 'aggressive', 'maximum'), false)
                         AND NOT (streams_per_encoder BETWEEN 1 AND 100) THEN 'streams' END,
               CASE WHEN duration_s < 0 THEN 'duration' END,
               CASE WHEN start_stream < 1 OR end_stream < 1 OR start_stream > end_stream THEN 'stream_range' END,
               CASE WHEN NOT (video_count BETWEEN 1 AND 1000) THEN 'videos' END,
               CASE WHEN NOT (video_duration_s BETWEEN 10 AND 3600) THEN 'video_length' END,
               CASE WHEN NOT (max_streams BETWEEN 10 AND 1000) THEN 'prepared' END
           ], lambda v: v IS NOT NULL) AS violations
    FROM runs
)
SELECT run_id, streams_per_encoder, violations, len(violations) = 0 AS valid FROM validated
