-- uses: all_pixels
SELECT scene_id, band, pixel_row // 10 AS overview_row, pixel_col // 10 AS overview_col, pixel_value,
       100 * avg((pixel_value = 0)::int) OVER (PARTITION BY scene_id, band) AS zero_pct
FROM all_pixels WHERE origin = 'source' AND pixel_row % 10 = 0 AND pixel_col % 10 = 0
