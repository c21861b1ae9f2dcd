-- uses: measured_scenes, fact_measurement
WITH fresh AS (
    SELECT * EXCLUDE (year_month, was_complete) FROM measured_scenes
    WHERE year_month = '2026-09' AND valid_count > 0
      AND coalesce(observed_on >= (SELECT max(observed_on) - 30 FROM fact_measurement), true)
)
SELECT * FROM fact_measurement ANTI JOIN fresh USING (scene_id, cell_idx) UNION ALL FROM fresh
