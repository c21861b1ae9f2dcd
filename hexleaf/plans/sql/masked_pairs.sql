-- The readings of 2025 before and after cloud masking.
-- uses: silver_as_of, silver_merge
SELECT scene_id, cell_idx, b.observed_on AS day_before, a.observed_on AS day_after,
       b.ndvi_mean AS ndvi_before, a.ndvi_mean AS ndvi_after
FROM (FROM silver_as_of WHERE year(observed_on) = 2025 AND valid_count > 0 AND ndvi_mean IS NOT NULL) b
FULL JOIN (FROM silver_merge WHERE year(observed_on) = 2025 AND valid_count > 0 AND ndvi_mean IS NOT NULL) a
USING (scene_id, cell_idx)
