SELECT run_id, stream_id, path, duration_s, width, height, size_bytes, timezone('UTC', probed_at) AS probed_at
FROM input_videos
QUALIFY row_number() OVER (PARTITION BY run_id, stream_id
                           ORDER BY probed_at DESC, duration_s DESC NULLS LAST, size_bytes DESC) = 1
