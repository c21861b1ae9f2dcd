-- Silver rows for the scenes of scene_pixels.
-- uses: scene_pixels, zone_pixels
SELECT scene_id, cell_idx, s.tile, s.observed_on, avg(ndvi) FILTER (is_clear) AS ndvi_mean,
       stddev_pop(ndvi) FILTER (is_clear) AS ndvi_std, avg(ndwi) FILTER (is_clear) AS ndwi_mean,
       count(*) AS pixel_count, count(*) FILTER (is_imaged) AS observed_count, count(*) FILTER (is_clear) AS valid_count,
       round(1e4 * observed_count / pixel_count) / 100 AS coverage_pct,
       round(1e4 * valid_count / nullif(observed_count, 0)) / 100 AS clear_pct,
       strftime(s.observed_on, '%Y-%m') AS year_month, s.was_complete
FROM (SELECT DISTINCT scene_id, tile, observed_on, was_complete FROM scene_pixels) s
JOIN zone_pixels USING (tile) LEFT JOIN scene_pixels USING (scene_id, pixel_row, pixel_col)
WHERE cell_idx IS NOT NULL GROUP BY scene_id, cell_idx, s.tile, s.observed_on, s.was_complete
