-- uses: vegetation_change
SELECT (row_number() OVER (ORDER BY loss_rank, cell_idx))::int AS place, cell_idx, tile, lat, lon, summer_2025,
       summer_2026, delta_summer, peak_2026, local_excess, label, loss_rank
FROM vegetation_change QUALIFY place <= 10
