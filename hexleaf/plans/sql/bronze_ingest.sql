-- uses: landed_pixels, manifest_build
SELECT scene_id, count(DISTINCT band) FILTER (is_new) AS written, count(DISTINCT band) FILTER (NOT is_new) AS skipped,
       4 - count(DISTINCT band) AS unavailable, count(nullif(pixel_value, 0)) AS nonzero_pixels,
       coalesce(sum(pixel_value), 0)::bigint AS pixel_sum
FROM manifest_build LEFT JOIN landed_pixels USING (scene_id) GROUP BY ALL
