-- uses: all_blocks, manifest_build
WITH rasters AS (
    SELECT origin, scene_id, band, count(*) AS n_blocks, count(*) FILTER (NOT is_sound) AS n_unsound,
           coalesce(sum(len(pixels)) FILTER (is_sound), 0)::bigint AS n_pixels,
           max(32 * block_row + height) FILTER (is_sound) AS height,
           max(32 * block_col + width) FILTER (is_sound) AS width, if(origin = 'source' AND band != 'SCL', 2, 1) AS f
    FROM all_blocks WHERE origin != 'zones' GROUP BY origin, scene_id, band
)
SELECT r.* EXCLUDE (f), epsg, aff_a / f AS pixel_size, aff_c AS origin_x, aff_f AS origin_y,
       (n_pixels = r.height * r.width AND r.height // f = g.height AND r.width // f = g.width) IS TRUE AS is_whole
FROM rasters r LEFT JOIN manifest_build USING (scene_id) LEFT JOIN tile_georefs g USING (tile)
