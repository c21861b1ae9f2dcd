-- uses: ops_stage_runs
WITH windowed AS (
    SELECT *, floor(epoch(ts) / 86400) - unnest(range(7)) AS first_day
    FROM ops_stage_runs WHERE ts IS NOT NULL AND stage IS NOT NULL
)
SELECT stage, to_timestamp(86400 * first_day) AS window_start, to_timestamp(86400 * (first_day + 7)) AS window_end,
       count(*) AS n_runs, count(*) FILTER (status = 'error') AS n_errors, count(*) FILTER (status = 'skip') AS n_skips,
       avg(seconds) FILTER (status = 'ok') AS mean_ok_seconds, max(seconds) FILTER (status = 'ok') AS max_ok_seconds
FROM windowed GROUP BY ALL
