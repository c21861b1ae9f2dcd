-- uses: wanted_items
SELECT scene_id, captured_at, tile, cloud_cover
FROM wanted_items
WHERE len(bbox) = 4 AND isfinite(bbox[1] + bbox[2] + bbox[3] + bbox[4])
  AND bbox[1] <= -79.0 AND bbox[3] >= -79.9 AND bbox[2] <= 44.1 AND bbox[4] >= 43.45
