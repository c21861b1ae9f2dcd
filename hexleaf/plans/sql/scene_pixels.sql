-- The aligned pixels of the manifest scenes that are complete after ingest, and whether they were before it.
-- uses: landed_pixels, dated_scenes
WITH scenes AS (
    SELECT scene_id, NOT bool_or(is_new) AS was_complete FROM landed_pixels GROUP BY ALL HAVING count(DISTINCT band) = 4
), aligned AS (
    SELECT scene_id, pixel_row, pixel_col,
           coalesce(max(pixel_value) FILTER (band = 'B03'), 0) AS green,
           coalesce(max(pixel_value) FILTER (band = 'B04'), 0) AS red,
           coalesce(max(pixel_value) FILTER (band = 'B08'), 0) AS nir,
           coalesce(max(pixel_value) FILTER (band = 'SCL'), 0) AS scl
    FROM landed_pixels GROUP BY ALL
)
SELECT aligned.*, tile, observed_on, was_complete,
       if(nir + red > 0, (nir - red) / (nir + red), NULL) AS ndvi,
       if(green + nir > 0, (green - nir) / (green + nir), NULL) AS ndwi,
       least(green, red, nir) > 0 AND scl != 0 AS is_imaged, is_imaged AND scl BETWEEN 4 AND 7 AS is_clear
FROM aligned JOIN scenes USING (scene_id) JOIN dated_scenes USING (scene_id)
