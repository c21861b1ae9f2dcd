-- uses: manifest_build, stream_scene_completion
SELECT scene_id, tile, captured_at,
       (epoch_us(indexed_at) - epoch_us(captured_at)) / 3.6e9 AS hours_to_catalog,
       (epoch_us(completed_at) - epoch_us(captured_at)) / 3.6e9 AS hours_to_bronze,
       (epoch_us(loaded_at) - epoch_us(captured_at)) / 3.6e9 AS hours_to_silver,
       CASE WHEN loaded_at IS NOT NULL THEN 'measured' WHEN n_bands = 4 THEN 'landed'
            WHEN n_bands > 0 THEN 'partial' ELSE 'catalogued' END AS progress
FROM manifest_build
LEFT JOIN (SELECT scene_id, min(indexed_at) AS indexed_at FROM catalog_items GROUP BY ALL) USING (scene_id)
LEFT JOIN stream_scene_completion USING (scene_id)
LEFT JOIN (SELECT scene_id, min(loaded_at) AS loaded_at FROM measurement_loads GROUP BY ALL) USING (scene_id)
