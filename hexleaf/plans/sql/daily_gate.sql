-- uses: dated_scenes
WITH days AS (SELECT tile, unnest(range(DATE '2025-01-01', DATE '2026-10-01', INTERVAL 1 DAY))::date AS observed_on
              FROM tile_georefs)
SELECT tile, observed_on AS interval_start, observed_on + 1 AS interval_end, count(scene_id) AS scenes,
       if(count(scene_id) = 0, 'skip', 'ok') AS status
FROM days LEFT JOIN dated_scenes USING (tile, observed_on)
GROUP BY tile, observed_on
