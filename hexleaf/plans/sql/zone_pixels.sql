-- Every pixel of the zone rasters with its cell, if it has one.
-- uses: all_pixels
SELECT scene_id AS tile, pixel_row, pixel_col, cell_idx
FROM all_pixels LEFT JOIN grid_cells ON tile = scene_id AND zone_no = nullif(pixel_value, -1)
WHERE origin = 'zones'
