WITH frames AS (SELECT DISTINCT ON (run_id, stream_id, frame_idx) * FROM video_frames),
cum AS (
    SELECT *, coalesce(sum(duration_us) OVER (PARTITION BY run_id, stream_id ORDER BY frame_idx
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ci
    FROM frames
),
based AS (SELECT *, pts_us - ci AS bi FROM cum),
filled AS (
    SELECT *, coalesce(pts_us, coalesce(
        last_value(bi IGNORE NULLS) OVER (PARTITION BY run_id, stream_id ORDER BY frame_idx
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
        first_value(bi IGNORE NULLS) OVER (PARTITION BY run_id, stream_id ORDER BY frame_idx
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) + ci) AS fp
    FROM based
),
shifted AS (
    SELECT *, fp - min(fp) OVER (PARTITION BY run_id, stream_id) AS sp FROM filled WHERE fp IS NOT NULL
),
normalized AS (
    SELECT s.run_id, s.stream_id, s.frame_idx, CAST(s.sp AS BIGINT) AS pts_us, s.duration_us, s.is_key, s.size_bytes
    FROM shifted s LEFT JOIN runs r USING (run_id)
    WHERE NOT coalesce(r.duration_s > 0, false) OR s.sp < r.duration_s * 1000000
)
SELECT * FROM normalized
