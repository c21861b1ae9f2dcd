-- uses: dim_scene, silver_merge
WITH counted AS (
    SELECT scene_id, tile, measured_coverage_pct,
           (SELECT count(*) FROM silver_merge m WHERE m.scene_id = s.scene_id AND observed_count > 0) AS observed_cells,
           (SELECT count(*) FROM grid_cells c WHERE c.tile = s.tile AND pixels_in_tile > 0) AS tile_cells
    FROM dim_scene s WHERE is_full_tile
)
SELECT * FROM counted WHERE 10 * observed_cells < 9 * tile_cells
