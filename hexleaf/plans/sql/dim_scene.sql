-- uses: dated_scenes, silver_merge
WITH sums AS (
    SELECT scene_id, sum(pixel_count) AS pixels, sum(observed_count) AS observed, sum(valid_count) AS clear
    FROM silver_merge GROUP BY ALL
)
SELECT scene_id, captured_at, observed_on, tile, scene_id[:3] AS satellite, cloud_cover AS declared_cloud_pct,
       nodata_pct AS declared_nodata_pct, if(pixels = 0, NULL, 100 * observed / pixels) AS measured_coverage_pct,
       if(observed = 0, NULL, 100 * clear / observed) AS measured_clear_pct, measured_coverage_pct >= 95 AS is_full_tile
FROM dated_scenes LEFT JOIN sums USING (scene_id)
