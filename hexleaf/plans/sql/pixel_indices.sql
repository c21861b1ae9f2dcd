-- uses: scene_pixels, zone_pixels
SELECT scene_id, pixel_row, pixel_col, cell_idx, green, red, nir, scl, ndvi, ndwi,
       is_imaged AND cell_idx IS NOT NULL AS is_observed, is_clear AND cell_idx IS NOT NULL AS is_valid
FROM scene_pixels LEFT JOIN zone_pixels USING (tile, pixel_row, pixel_col) WHERE was_complete
