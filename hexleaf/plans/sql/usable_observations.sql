-- uses: fact_measurement, dim_region
SELECT scene_id, cell_idx, dim_region.tile, observed_on, year(observed_on)::int AS year,
       strftime(observed_on, '%m-%d') BETWEEN '06-15' AND '08-31' AS in_summer_window,
       month(observed_on) IN (5, 6, 7, 8, 9) AS in_growing_season, ndvi_mean, valid_count
FROM fact_measurement JOIN dim_region USING (cell_idx)
WHERE is_land AND year(observed_on) IN (2025, 2026) AND coverage_pct >= 70 AND clear_pct >= 70
