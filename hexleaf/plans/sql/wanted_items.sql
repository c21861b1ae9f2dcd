-- uses: flat_items
SELECT * FROM (SELECT * FROM flat_items QUALIFY indexed_at = max(indexed_at) OVER (PARTITION BY scene_id))
WHERE collection_id = 'sentinel-2-l2a' AND cloud_cover < 80 AND capture_day BETWEEN '2025-01-01' AND '2026-09-30'
