-- uses: loaded_rows, silver_merge, dim_region, cell_year_composite
WITH earlier AS (
    SELECT * EXCLUDE (load_no) FROM loaded_rows WHERE load_no <= 607
    QUALIFY load_no = max(load_no) OVER (PARTITION BY scene_id, cell_idx)
), usable AS (
    SELECT scene_id, cell_idx, year(observed_on)::int AS year, is_after, observed_on, ndvi_mean
    FROM (SELECT *, false AS is_after FROM earlier UNION ALL SELECT *, true FROM silver_merge)
    JOIN dim_region USING (cell_idx)
    WHERE is_land AND year IN (2025, 2026) AND valid_count > 0 AND coverage_pct >= 70 AND clear_pct >= 70
), changed AS (
    SELECT scene_id, cell_idx, year, bool_or(NOT is_after) AS was_usable, bool_or(is_after) AS is_usable
    FROM usable SEMI JOIN (FROM silver_merge EXCEPT FROM earlier) USING (scene_id, cell_idx) GROUP BY ALL
), counts AS (
    SELECT cell_idx, year, count(*) FILTER (NOT was_usable) AS n_entered, count(*) FILTER (NOT is_usable) AS n_left,
           count(*) FILTER (was_usable AND is_usable) AS n_altered
    FROM changed GROUP BY ALL
), medians AS (
    SELECT cell_idx, year, median(ndvi_mean) AS median_before FROM usable
    WHERE NOT is_after AND strftime(observed_on, '%m-%d') BETWEEN '06-15' AND '08-31' GROUP BY ALL
)
FROM counts LEFT JOIN medians USING (cell_idx, year) LEFT JOIN cell_year_composite USING (cell_idx, year)
