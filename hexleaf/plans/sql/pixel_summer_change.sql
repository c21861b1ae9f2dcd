-- uses: pixel_indices, dated_scenes
SELECT tile, pixel_row, pixel_col, cell_idx,
       count(*) FILTER (year(observed_on) = 2025) AS n_2025, count(*) FILTER (year(observed_on) = 2026) AS n_2026,
       median(ndvi) FILTER (year(observed_on) = 2025) AS ndvi_2025,
       median(ndvi) FILTER (year(observed_on) = 2026) AS ndvi_2026, ndvi_2026 - ndvi_2025 AS delta_ndvi
FROM pixel_indices JOIN dated_scenes USING (scene_id)
WHERE is_valid AND strftime(observed_on, '%m-%d') BETWEEN '06-15' AND '08-31'
GROUP BY tile, pixel_row, pixel_col, cell_idx
