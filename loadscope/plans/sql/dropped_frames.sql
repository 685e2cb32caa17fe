WITH drops AS (
    SELECT run_id, encoder_id,
           CAST(coalesce(max(list_max(list_transform(regexp_extract_all(line, 'drop=\s*([0-9]+)', 1),
                                                     lambda x: TRY_CAST(x AS BIGINT)))), 0) AS BIGINT) AS drop_max
    FROM log_lines GROUP BY run_id, encoder_id
)
SELECT run_id, encoder_id, drop_max FROM drops
