SELECT run_id, CAST(rank AS BIGINT) AS rank, path, size_bytes FROM (
    SELECT run_id, path, size_bytes, row_number() OVER (PARTITION BY run_id ORDER BY path) AS rank
    FROM output_files WHERE NOT is_dir AND regexp_matches(path, '^input/[^/]+$')
) WHERE rank <= 4
