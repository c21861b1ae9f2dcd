-- uses: all_pixels
WITH kept AS (
    FROM all_pixels WHERE origin = 'source' AND band IN ('B03', 'B04', 'B08')
    WINDOW raster AS (PARTITION BY scene_id, band)
    QUALIFY pixel_row // 2 < (max(pixel_row) OVER raster + 1) // 2
        AND pixel_col // 2 < (max(pixel_col) OVER raster + 1) // 2
)
SELECT scene_id, band, pixel_row // 2 AS pixel_row, pixel_col // 2 AS pixel_col,
       coalesce(round_even(avg(nullif(pixel_value, 0)), 0), 0)::int AS pixel_value
FROM kept GROUP BY 1, 2, 3, 4
