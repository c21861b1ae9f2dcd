-- uses: all_pixels
WITH marked AS (
    SELECT *, if(bool_and(pixel_value = 0) OVER (PARTITION BY scene_id, band, pixel_row), pixel_row, NULL) AS empty_row,
           if(bool_and(pixel_value = 0) OVER (PARTITION BY scene_id, band, pixel_col), pixel_col, NULL) AS empty_col
    FROM all_pixels WHERE origin = 'bronze'
)
SELECT scene_id, band, count(*) AS n_pixels, 100 * avg((pixel_value = 0)::int) AS zero_pct,
       count(DISTINCT empty_row) AS zero_rows, min(empty_row) AS first_zero_row, max(empty_row) AS last_zero_row,
       count(DISTINCT empty_col) AS zero_cols, min(empty_col) AS first_zero_col, max(empty_col) AS last_zero_col
FROM marked GROUP BY ALL
