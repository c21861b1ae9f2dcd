-- uses: vegetation_change, dim_scene, dim_date, fact_violations, check_freshness, check_full_scene_cells
-- uses: check_declared_nodata, check_latest_scene, alert_failed_stages, alert_slow_stages
WITH key_values(target, keys) AS (
    SELECT 'stg_cells.cell_idx', list(cell_idx::text) FROM grid_cells
    UNION ALL SELECT 'stg_scenes.scene_id', list(scene_id) FROM manifest_build
    UNION ALL SELECT 'dim_region.cell_idx', list(cell_idx::text) FROM dim_region
    UNION ALL SELECT 'dim_scene.scene_id', list(scene_id) FROM dim_scene
    UNION ALL SELECT 'dim_date.date_day', list(date_day::text) FROM dim_date
    UNION ALL SELECT 'vegetation_change.cell_idx', list(cell_idx::text) FROM vegetation_change
), fact_rules(check_kind, name, violation) AS (
    VALUES ('not_null', 'ndvi_mean', 'ndvi_null'), ('range', 'ndvi_mean', 'ndvi_range'),
           ('range', 'coverage_pct', 'coverage_range'), ('range', 'clear_pct', 'clear_range'),
           ('relationship', 'cell_idx', 'unknown_cell'), ('relationship', 'scene_id', 'unknown_scene'),
           ('relationship', 'observed_on', 'unknown_date')
), counted(check_kind, target, failures) AS (
    SELECT 'not_null', target, coalesce(len(keys) - list_count(keys), 0) FROM key_values
    UNION ALL SELECT 'unique', target, coalesce(len(list_filter(map_values(list_histogram(keys)), lambda n: n > 1)), 0)
        FROM key_values
    UNION ALL SELECT check_kind, 'fact_measurement.' || name, count(scene_id)
        FROM fact_rules LEFT JOIN fact_violations USING (violation) GROUP BY ALL
    UNION ALL SELECT 'not_null', 'fact_measurement.cell_idx', count(*) - count(cell_idx) FROM fact_measurement
    UNION ALL SELECT 'not_null', 'fact_measurement.scene_id', count(*) - count(scene_id) FROM fact_measurement
    UNION ALL SELECT 'not_null', 'fact_measurement.observed_on', count(*) - count(observed_on) FROM fact_measurement
    UNION ALL SELECT 'not_null', 'fact_measurement.observed_count', count(*) - count(observed_count) FROM fact_measurement
    UNION ALL SELECT 'not_null', 'stg_measurements.scene_id', count(*) - count(scene_id) FROM silver_merge
    UNION ALL SELECT 'not_null', 'stg_measurements.cell_idx', count(*) - count(cell_idx) FROM silver_merge
    UNION ALL SELECT 'not_null', 'vegetation_change.delta_summer', count(*) - count(delta_summer) FROM vegetation_change
    UNION ALL SELECT 'range', 'dim_region.water_pct', count(*) FROM dim_region WHERE water_pct NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'range', 'dim_scene.declared_cloud_pct', count(*)
        FROM dim_scene WHERE declared_cloud_pct NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'range', 'dim_scene.measured_coverage_pct', count(*)
        FROM dim_scene WHERE measured_coverage_pct NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'range', 'vegetation_change.delta_summer', count(*) FROM vegetation_change WHERE abs(delta_summer) > 2
    UNION ALL SELECT 'accepted_values', 'vegetation_change.label', count(*) FROM vegetation_change
        WHERE label NOT IN ('conversion', 'regional', 'rotation_or_stress', 'local_unclassified', 'stable')
    UNION ALL SELECT 'unique_combination', 'stg_measurements', count(*)
        FROM (SELECT 1 FROM silver_merge GROUP BY scene_id, cell_idx HAVING count(*) > 1)
    UNION ALL SELECT 'unique_combination', 'fact_measurement', count(*)
        FROM (SELECT 1 FROM fact_measurement GROUP BY scene_id, cell_idx HAVING count(*) > 1)
    UNION ALL SELECT 'unique_combination', 'cell_year_composite', count(*)
        FROM (SELECT 1 FROM cell_year_composite GROUP BY cell_idx, year HAVING count(*) > 1)
    UNION ALL SELECT 'custom', 'check_freshness', count(*) FROM check_freshness
    UNION ALL SELECT 'custom', 'check_full_scene_cells', count(*) FROM check_full_scene_cells
), warnings(target, failures) AS (
    SELECT 'check_declared_nodata', count(*) FROM check_declared_nodata
    UNION ALL SELECT 'check_latest_scene', count(*) FROM check_latest_scene
    UNION ALL SELECT 'alert_failed_stages', count(*) FROM alert_failed_stages
    UNION ALL SELECT 'alert_slow_stages', count(*) FROM alert_slow_stages
)
SELECT *, if(failures = 0, 'pass', severity) AS status
FROM (SELECT check_kind, target, 'error' AS severity, failures FROM counted
      UNION ALL SELECT 'custom', target, 'warn', failures FROM warnings)
