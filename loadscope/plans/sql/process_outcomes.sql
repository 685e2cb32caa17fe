WITH x AS (
    SELECT run_id, encoder_id, line_no,
           regexp_matches(line, 'Exit code:\s*(-?[0-9]+)') AS has,
           TRY_CAST(regexp_extract(line, 'Exit code:\s*(-?[0-9]+)', 1) AS BIGINT) AS code
    FROM log_lines
),
a AS (
    SELECT run_id, encoder_id, first(code ORDER BY line_no DESC) FILTER (WHERE has) AS exit_code
    FROM x GROUP BY run_id, encoder_id
)
SELECT run_id, encoder_id, CAST(exit_code AS BIGINT) AS exit_code,
       CASE WHEN exit_code = 0 THEN 'succeeded' WHEN exit_code IS NOT NULL THEN 'failed' ELSE 'unfinished' END
           AS outcome
FROM a
