-- uses: remeasured_scenes, measured_scenes, outdated_bands
SELECT scene_id, cell_idx, a.tile, a.observed_on, bands_replaced,
       b.valid_count AS valid_before, a.valid_count AS valid_after, b.ndvi_mean AS ndvi_before,
       a.ndvi_mean AS ndvi_after, b.ndwi_mean AS ndwi_before, a.ndwi_mean AS ndwi_after
FROM remeasured_scenes a LEFT JOIN measured_scenes b USING (scene_id, cell_idx)
JOIN (SELECT scene_id, count(*) AS bands_replaced FROM outdated_bands GROUP BY ALL) USING (scene_id)
