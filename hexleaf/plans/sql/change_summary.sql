-- uses: vegetation_change
SELECT coalesce(tile, '*') AS tile, count(*) AS n_cells, median(delta_summer) AS median_delta,
       quantile_cont(delta_summer, 0.1) AS p10_delta,
       count(*) FILTER (label = 'conversion') AS n_conversion, count(*) FILTER (label = 'regional') AS n_regional,
       count(*) FILTER (label = 'rotation_or_stress') AS n_rotation_or_stress,
       count(*) FILTER (label = 'local_unclassified') AS n_local_unclassified,
       count(*) FILTER (label = 'stable') AS n_stable
FROM vegetation_change GROUP BY ROLLUP (tile)
