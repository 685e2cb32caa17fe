WITH f AS (
    SELECT run_id, path, size_bytes, NOT is_dir AND starts_with(path, 'output/') AS below_output
    FROM output_files
),
a AS (
    SELECT run_id,
           CAST(count_if(below_output AND ends_with(path, '.m3u8')) AS BIGINT) AS playlists,
           CAST(count_if(below_output AND ends_with(path, '.ts')) AS BIGINT) AS segments,
           CAST(coalesce(sum(CASE WHEN below_output THEN size_bytes END), 0) AS DOUBLE) / 1048576 AS total_mb
    FROM f GROUP BY run_id
)
SELECT run_id, playlists, segments, total_mb,
       CASE WHEN playlists > 0 THEN segments / playlists ELSE 0.0 END AS segments_per_playlist
FROM a
