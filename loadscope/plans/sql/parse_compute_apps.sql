WITH apps_rows AS (
    SELECT row_number() OVER () AS probe_row, run_id, sample_seq, ts, payload
    FROM gpu_probes WHERE kind = 'apps' AND payload IS NOT NULL
),
apps_lines AS (
    SELECT probe_row, run_id, sample_seq, ts, regexp_replace(unnest(string_split(payload, chr(10))), '^\s+|\s+$', '', 'g') AS line
    FROM apps_rows
),
apps_kept AS (
    SELECT probe_row, run_id, sample_seq, ts,
           list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
    FROM apps_lines WHERE line <> '' AND len(string_split(line, ',')) >= 3
),
apps_typed AS (
    SELECT probe_row, run_id, sample_seq, ts,
           CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS pid,
           f[2] AS process_name,
           CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS gpu_memory_mb
    FROM apps_kept
),
apps_bad AS (SELECT DISTINCT probe_row FROM apps_typed WHERE pid IS NULL OR gpu_memory_mb IS NULL),
apps AS (SELECT * FROM apps_typed WHERE probe_row NOT IN (SELECT probe_row FROM apps_bad))
SELECT run_id, sample_seq, timezone('UTC', ts) AS ts, pid, process_name, gpu_memory_mb FROM apps
