-- The fact without the rows that break its rules.
-- uses: silver_merge, manifest_build
SELECT * EXCLUDE (year_month)
FROM silver_merge SEMI JOIN grid_cells USING (cell_idx) SEMI JOIN manifest_build USING (scene_id)
WHERE valid_count > 0 AND abs(ndvi_mean) <= 1 AND year(observed_on) IN (2025, 2026)
  AND coalesce(coverage_pct, 0) BETWEEN 0 AND 100 AND coalesce(clear_pct, 0) BETWEEN 0 AND 100
