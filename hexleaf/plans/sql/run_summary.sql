-- uses: ops_stage_runs
WITH attempts AS (
    SELECT * EXCLUDE (line_id), min(line_id) AS line_id
    FROM ops_stage_runs WHERE ts IS NOT NULL AND stage IS NOT NULL AND run_id != 'manual' GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, stage ORDER BY ts DESC, line_id DESC) = 1 AS is_last FROM attempts
)
SELECT run_id, count(*) AS n_attempts, count(*) FILTER (status = 'error') AS n_errors, max(ts) AS finished_at,
       coalesce(sum(seconds), 0) AS total_seconds,
       coalesce(sum(bands_written), 0)::bigint AS bands_written, coalesce(sum(bands_skipped), 0)::bigint AS bands_skipped,
       coalesce(sum(rows_updated), 0)::bigint AS rows_updated, coalesce(sum(rows_inserted), 0)::bigint AS rows_inserted,
       CASE WHEN bool_or(is_last AND status = 'error') THEN 'error'
            WHEN bool_or(is_last AND status = 'skip') THEN 'skip' ELSE 'ok' END AS outcome
FROM marked GROUP BY run_id
