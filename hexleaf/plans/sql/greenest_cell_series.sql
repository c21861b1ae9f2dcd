-- uses: masked_pairs, fact_measurement, dim_region
WITH picked AS (
    SELECT dim_region.tile, cell_idx, avg(ndvi_mean) AS july_mean
    FROM fact_measurement JOIN dim_region USING (cell_idx)
    WHERE is_land AND strftime(observed_on, '%Y-%m') = '2025-07' AND ndvi_mean IS NOT NULL
    GROUP BY dim_region.tile, cell_idx
    QUALIFY row_number() OVER (PARTITION BY dim_region.tile ORDER BY round(july_mean, 9) DESC, cell_idx) = 1
)
SELECT picked.*, scene_id, coalesce(day_after, day_before) AS observed_on, ndvi_before, ndvi_after
FROM picked JOIN masked_pairs USING (cell_idx)
