-- uses: daily_ndvi_series
SELECT p.cell_idx, p.observed_on, p.ndvi, a.ndvi AS previous_ndvi, b.ndvi AS next_ndvi,
       least(a.ndvi, b.ndvi) - p.ndvi AS depth
FROM daily_ndvi_series p
JOIN daily_ndvi_series a ON a.cell_idx = p.cell_idx AND a.observed_on = p.observed_on - p.gap_days
JOIN daily_ndvi_series b ON b.cell_idx = p.cell_idx AND p.observed_on = b.observed_on - b.gap_days
WHERE p.gap_days <= 20 AND b.gap_days <= 20 AND round(depth, 9) >= 0.15
