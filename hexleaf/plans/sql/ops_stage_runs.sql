WITH entries AS (SELECT line_id, try_cast(line_text AS json) AS j FROM stage_log WHERE json_valid(line_text))
SELECT line_id, try_cast(j ->> 'ts' AS timestamptz) AS ts, j ->> 'run_id' AS run_id, j ->> 'stage' AS stage,
       try_cast(j ->> 'seconds' AS double) AS seconds, j ->> 'status' AS status,
       try_cast(j ->> 'start' AS date) AS interval_start, try_cast(j ->> 'end' AS date) AS interval_end,
       try_cast(j ->> 'scenes' AS bigint) AS scenes, try_cast(j ->> 'bands_written' AS bigint) AS bands_written,
       try_cast(j ->> 'bands_skipped' AS bigint) AS bands_skipped, try_cast(j ->> 'rows_out' AS bigint) AS rows_out,
       try_cast(j ->> 'rows_updated' AS bigint) AS rows_updated,
       try_cast(j ->> 'rows_inserted' AS bigint) AS rows_inserted, j ->> 'detail' AS detail
FROM entries WHERE json_type(j) = 'OBJECT'
