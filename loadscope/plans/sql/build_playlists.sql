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
),
seg_in AS (
    SELECT n.*, CAST(coalesce(r.segment_s, 6) AS BIGINT) * 1000000 AS seg_len
    FROM normalized n LEFT JOIN runs r USING (run_id)
),
last_pts AS (SELECT run_id, stream_id, max(pts_us) AS lp FROM seg_in GROUP BY run_id, stream_id),
ends AS (
    SELECT s.run_id, s.stream_id, max(s.seg_len) AS seg_len, max(s.pts_us + s.duration_us) AS stream_end
    FROM seg_in s JOIN last_pts l ON l.run_id = s.run_id AND l.stream_id = s.stream_id AND s.pts_us = l.lp
    GROUP BY s.run_id, s.stream_id
),
marks AS (
    SELECT run_id, stream_id, stream_end, unnest(range(0, (stream_end + seg_len - 1) // seg_len)) * seg_len AS kl
    FROM ends WHERE stream_end > 0
),
keys AS (SELECT run_id, stream_id, pts_us FROM seg_in WHERE is_key),
starts AS (
    SELECT DISTINCT m.run_id, m.stream_id, m.stream_end,
           (SELECT min(k.pts_us) FROM keys k WHERE k.run_id = m.run_id AND k.stream_id = m.stream_id
                                               AND k.pts_us >= m.kl) AS start_us
    FROM marks m
),
segs AS (
    SELECT run_id, stream_id, start_us,
           CAST(row_number() OVER (PARTITION BY run_id, stream_id ORDER BY start_us) - 1 AS BIGINT) AS seg_idx,
           lead(start_us) OVER (PARTITION BY run_id, stream_id ORDER BY start_us) AS next_us, stream_end
    FROM starts WHERE start_us IS NOT NULL
),
segments AS (
    SELECT g.run_id, g.stream_id, g.seg_idx, CAST(g.start_us AS BIGINT) AS start_us,
           CAST(coalesce(g.next_us, g.stream_end) - g.start_us AS BIGINT) AS duration_us,
           CAST(count(f.frame_idx) AS BIGINT) AS frames, CAST(coalesce(sum(f.size_bytes), 0) AS BIGINT) AS bytes
    FROM segs g LEFT JOIN seg_in f ON f.run_id = g.run_id AND f.stream_id = g.stream_id
         AND f.pts_us >= g.start_us AND (g.next_us IS NULL OR f.pts_us < g.next_us)
    GROUP BY g.run_id, g.stream_id, g.seg_idx, g.start_us, g.next_us, g.stream_end
)
SELECT run_id, stream_id, count(*) AS segments,
       '#EXTM3U' || chr(10) || '#EXT-X-VERSION:3' || chr(10) || '#EXT-X-TARGETDURATION:'
       || CAST(CAST(ceil(max(duration_us) / 1000000) AS BIGINT) AS VARCHAR) || chr(10)
       || '#EXT-X-MEDIA-SEQUENCE:0' || chr(10) || '#EXT-X-PLAYLIST-TYPE:EVENT' || chr(10)
       || string_agg('#EXTINF:' || printf('%.6f', duration_us / 1000000) || ',' || chr(10) || 'segment_'
                     || printf('%03d', seg_idx) || '.ts', chr(10) ORDER BY seg_idx) || chr(10) AS playlist
FROM segments GROUP BY run_id, stream_id
