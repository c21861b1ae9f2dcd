-- uses: flat_items
WITH scenes AS (
    SELECT tile, capture_day, scene_id, min(timezone('UTC', indexed_at)) AS first_seen
    FROM flat_items
    WHERE collection_id = 'sentinel-2-l2a' AND tile IS NOT NULL AND cloud_cover < 80 AND captured_at IS NOT NULL
    GROUP BY ALL
)
SELECT tile, capture_day, count(*) AS n_scenes,
       count(*) FILTER (first_seen > capture_day + INTERVAL 36 HOUR) AS n_late, n_late > 0 AS needs_replay
FROM scenes GROUP BY tile, capture_day
