-- uses: masked_pairs
SELECT cell_idx, count(ndvi_before) AS n_before, count(ndvi_after) AS n_after,
       count(*) FILTER (ndvi_before < 0.3 AND day_before BETWEEN '2025-06-01' AND '2025-08-31') AS low_summer_before,
       count(*) FILTER (ndvi_after < 0.3 AND day_after BETWEEN '2025-06-01' AND '2025-08-31') AS low_summer_after,
       count(*) FILTER (ndvi_after IS NULL) AS n_removed,
       median(ndvi_before) FILTER (ndvi_after IS NULL) AS removed_median,
       n_before - n_removed AS n_kept, median(ndvi_after - ndvi_before) AS kept_median_change
FROM masked_pairs GROUP BY cell_idx
