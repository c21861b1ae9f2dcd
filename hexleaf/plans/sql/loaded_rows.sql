-- Every loaded measurement once, in the shape of silver.
SELECT DISTINCT scene_id, cell_idx, tile, observed_on,
       if(isfinite(ndvi_mean), ndvi_mean::double, NULL) AS ndvi_mean,
       if(isfinite(ndvi_std), ndvi_std::double, NULL) AS ndvi_std,
       if(isfinite(ndwi_mean), ndwi_mean::double, NULL) AS ndwi_mean,
       pixel_count::bigint AS pixel_count, observed_count::bigint AS observed_count, valid_count::bigint AS valid_count,
       round(1e4 * observed_count / nullif(pixel_count, 0)) / 100 AS coverage_pct,
       round(1e4 * valid_count / nullif(observed_count, 0)) / 100 AS clear_pct,
       strftime(observed_on, '%Y-%m') AS year_month, load_no
FROM measurement_loads
