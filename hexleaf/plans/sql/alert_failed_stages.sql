-- uses: ops_stage_runs
SELECT line_id, ts, run_id, stage FROM ops_stage_runs WHERE status = 'error' AND ts >= '2026-09-24T00:00:00Z'
