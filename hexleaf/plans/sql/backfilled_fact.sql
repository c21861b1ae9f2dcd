-- The fact once all imagery on hand has been measured into silver.
-- uses: measured_scenes, silver_merge
SELECT * EXCLUDE (year_month)
FROM (FROM silver_merge ANTI JOIN measured_scenes USING (scene_id, cell_idx)
      UNION ALL SELECT * EXCLUDE (was_complete) FROM measured_scenes)
WHERE valid_count > 0
