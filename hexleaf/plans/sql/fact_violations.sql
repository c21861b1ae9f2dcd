-- uses: fact_measurement, manifest_build
WITH tested AS (
    SELECT scene_id, cell_idx, tile, observed_on,
           ndvi_mean IS NULL AS ndvi_null, abs(ndvi_mean) > 1 AS ndvi_range,
           abs(coverage_pct - 50) > 50 AS coverage_range, abs(clear_pct - 50) > 50 AS clear_range,
           cell_idx NOT IN (SELECT cell_idx FROM grid_cells) AS unknown_cell,
           scene_id NOT IN (SELECT scene_id FROM manifest_build) AS unknown_scene,
           year(observed_on) NOT IN (2025, 2026) AS unknown_date
    FROM fact_measurement
)
SELECT scene_id, cell_idx, violation, tile, observed_on
FROM tested UNPIVOT (is_broken FOR violation IN (
    ndvi_null, ndvi_range, coverage_range, clear_range, unknown_cell, unknown_scene, unknown_date))
WHERE is_broken
