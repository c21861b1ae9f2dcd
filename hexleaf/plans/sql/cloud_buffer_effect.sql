-- uses: pixel_indices, silver_compute
WITH near AS (
    SELECT DISTINCT scene_id, pixel_row + down AS pixel_row, pixel_col + across AS pixel_col
    FROM pixel_indices, range(-2, 3) a(down), range(-2, 3) b(across) WHERE scl IN (3, 8, 9, 10)
), away AS (FROM pixel_indices ANTI JOIN near USING (scene_id, pixel_row, pixel_col) WHERE is_valid)
SELECT scene_id, cell_idx, valid_count, ndvi_mean, count(ndvi) AS buffered_count, avg(ndvi) AS buffered_ndvi_mean
FROM silver_compute LEFT JOIN away USING (scene_id, cell_idx) GROUP BY ALL
