-- uses: dim_region, zone_pixels
WITH cells AS (SELECT *, if(in_tile, pixels_in_tile, NULL) AS n FROM dim_region),
assigned AS (SELECT tile, 100 * count(cell_idx) / count(*) AS assigned_pct FROM zone_pixels GROUP BY ALL)
SELECT tile, count(cell_idx) AS n_cells, count(n) AS n_in_tile, count(*) FILTER (is_land) AS n_land, assigned_pct,
       avg(n) AS pixels_mean, stddev_samp(n) AS pixels_std, min(n) AS pixels_min, quantile_cont(n, 0.25) AS pixels_p25,
       quantile_cont(n, 0.5) AS pixels_p50, quantile_cont(n, 0.75) AS pixels_p75, max(n) AS pixels_max
FROM tile_georefs LEFT JOIN cells USING (tile) LEFT JOIN assigned USING (tile) GROUP BY ALL
