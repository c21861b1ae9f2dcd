-- uses: dim_scene, silver_merge
SELECT scene_id, dim_scene.tile, declared_nodata_pct,
       round(1e4 * sum(pixel_count - observed_count) / sum(pixel_count)) / 100 AS measured_nodata_pct
FROM dim_scene JOIN silver_merge USING (scene_id)
WHERE round(abs(100 - measured_coverage_pct - declared_nodata_pct), 9) > 5
GROUP BY ALL
