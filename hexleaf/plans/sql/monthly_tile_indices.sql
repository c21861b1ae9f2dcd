-- uses: fact_measurement, dim_region
WITH readings AS (
    SELECT unnest([dim_region.tile, '*']) AS tile, strftime(observed_on, '%Y-%m') AS year_month, scene_id, cell_idx,
           valid_count AS n, ndvi_mean AS ndvi, ndvi_std AS spread, ndwi_mean AS ndwi
    FROM fact_measurement JOIN dim_region USING (cell_idx)
    WHERE is_land AND year(observed_on) IN (2025, 2026) AND abs(ndvi_mean) <= 1 AND ndvi_std + ndwi_mean IS NOT NULL
), centred AS (
    SELECT *, sum(n * ndvi) OVER months / sum(n) OVER months AS centre
    FROM readings WINDOW months AS (PARTITION BY tile, year_month)
)
SELECT tile, year_month, count(DISTINCT scene_id) AS n_scenes, count(DISTINCT cell_idx) AS n_cells,
       sum(n)::bigint AS valid_pixels, min(centre) AS ndvi_mean,
       sqrt(sum(n * (spread ^ 2 + (ndvi - centre) ^ 2)) / sum(n)) AS ndvi_std, sum(n * ndwi) / sum(n) AS ndwi_mean
FROM centred GROUP BY ALL
