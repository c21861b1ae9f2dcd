-- uses: silver_merge, manifest_build, dim_scene, dim_date, vegetation_change, ops_stage_runs
SELECT 'stg_measurements' AS model, count(*) AS n_rows, count(DISTINCT scene_id) AS n_keys FROM silver_merge
UNION ALL SELECT 'stg_scenes', count(*), count(DISTINCT scene_id) FROM manifest_build
UNION ALL SELECT 'stg_cells', count(*), count(DISTINCT cell_idx) FROM grid_cells
UNION ALL SELECT 'stg_neighbours', count(*), count(DISTINCT cell_idx) FROM cell_neighbours
UNION ALL SELECT 'dim_region', count(*), count(DISTINCT cell_idx) FROM dim_region
UNION ALL SELECT 'dim_scene', count(*), count(DISTINCT scene_id) FROM dim_scene
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_day) FROM dim_date
UNION ALL SELECT 'fact_measurement', count(*), count(DISTINCT scene_id) FROM fact_measurement
UNION ALL SELECT 'cell_year_composite', count(*), count(DISTINCT cell_idx) FROM cell_year_composite
UNION ALL SELECT 'vegetation_change', count(*), count(DISTINCT cell_idx) FROM vegetation_change
UNION ALL SELECT 'ops_stage_runs', count(*), count(DISTINCT run_id) FROM ops_stage_runs
