-- uses: flat_items
WITH runs AS (
    SELECT day::date AS run, timezone('UTC', day + INTERVAL 12 HOUR) AS started_at
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-10-02', INTERVAL 1 DAY) AS days(day)
), seen AS (
    SELECT run, scene_id, max(indexed_at) AS indexed_at FROM runs JOIN flat_items ON indexed_at <= started_at GROUP BY ALL
)
SELECT scene_id, indexed_at, tile, captured_at, cloud_cover, nodata_pct, min(run) AS first_run, max(run) AS last_run,
       bool_or(run = capture_day + 1) AS seen_when_due
FROM seen JOIN flat_items USING (scene_id, indexed_at)
WHERE collection_id = 'sentinel-2-l2a' AND cloud_cover < 80 AND capture_day BETWEEN '2025-01-01' AND run
  AND reject_reason IS NULL AND tile IN (SELECT tile FROM tile_georefs)
GROUP BY ALL
