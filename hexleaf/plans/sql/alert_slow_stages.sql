-- uses: ops_stage_runs
SELECT line_id, ts, run_id, stage, seconds, median(seconds) OVER (PARTITION BY stage) AS med_seconds
FROM ops_stage_runs WHERE status = 'ok' AND stage IS NOT NULL
QUALIFY ts >= '2026-09-24T00:00:00Z' AND seconds > greatest(60, round(3 * med_seconds, 9))
