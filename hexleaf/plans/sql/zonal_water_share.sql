-- uses: all_pixels, zone_pixels, manifest_build, dim_region
WITH classes AS (FROM all_pixels WHERE origin = 'bronze' AND band = 'SCL'),
counts AS (
    SELECT scene_id, cell_idx, count(nullif(pixel_value, 0)) AS n_classified, count(*) FILTER (pixel_value = 6) AS n_water,
           100 * n_water / nullif(n_classified, 0) AS water_pct
    FROM manifest_build SEMI JOIN classes USING (scene_id)
    JOIN zone_pixels USING (tile) LEFT JOIN classes c USING (scene_id, pixel_row, pixel_col)
    GROUP BY scene_id, cell_idx
)
SELECT counts.*, (counts.water_pct < 90) != is_land AS land_flag_differs FROM counts JOIN dim_region USING (cell_idx)
