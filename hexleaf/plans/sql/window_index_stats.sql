-- uses: all_pixels
WITH pixels AS (FROM all_pixels WHERE origin = 'source' AND band IN ('B04', 'B08')),
indices AS (
    SELECT scene_id, sum(if(band = 'B08', pixel_value, -pixel_value)) / sum(pixel_value) AS ndvi
    FROM pixels WHERE pixel_row BETWEEN 20 AND 51 AND pixel_col BETWEEN 20 AND 51
    GROUP BY scene_id, pixel_row, pixel_col HAVING sum(pixel_value) > 0
), scenes AS (SELECT scene_id FROM pixels GROUP BY ALL HAVING count(DISTINCT band) = 2)
SELECT scene_id, count(ndvi) AS n_defined, 100 * count(ndvi) / 1024 AS defined_pct, avg(ndvi) AS ndvi_mean,
       min(ndvi) AS ndvi_min, max(ndvi) AS ndvi_max
FROM scenes LEFT JOIN indices USING (scene_id) GROUP BY ALL
