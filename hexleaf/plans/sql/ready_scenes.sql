-- uses: manifest_build, stream_scene_completion
SELECT scene_id, tile, captured_at, row_number() OVER (PARTITION BY tile ORDER BY captured_at, scene_id) AS queue_no
FROM manifest_build JOIN stream_scene_completion USING (scene_id) WHERE is_complete
