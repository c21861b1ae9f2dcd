-- uses: all_pixels, downsample_bands
WITH landed AS (FROM all_pixels WHERE origin = 'bronze'),
offered AS (
    FROM downsample_bands
    UNION ALL SELECT * EXCLUDE (origin) FROM all_pixels WHERE origin = 'source' AND band NOT IN ('B03', 'B04', 'B08')
), pairs AS (
    SELECT scene_id, band, coalesce(landed.pixel_value, 0) AS a, coalesce(offered.pixel_value, 0) AS b
    FROM landed FULL JOIN offered USING (scene_id, band, pixel_row, pixel_col)
), shared AS (SELECT scene_id, band FROM all_pixels GROUP BY ALL HAVING count(DISTINCT origin) = 2)
SELECT scene_id, band, count(nullif(a, 0)) AS landed_pixels, count(nullif(b, 0)) AS offered_pixels,
       count(nullif(a, b)) AS changed_pixels, max(abs(a - b))::bigint AS max_difference
FROM pairs SEMI JOIN shared USING (scene_id, band) GROUP BY ALL
