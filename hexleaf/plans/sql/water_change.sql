-- uses: fact_measurement
WITH summers AS (
    SELECT cell_idx, year(observed_on) AS year, median(ndwi_mean) AS ndwi
    FROM fact_measurement
    WHERE ndwi_mean IS NOT NULL AND coverage_pct >= 70 AND clear_pct >= 70
      AND strftime(observed_on, '%m-%d') BETWEEN '06-15' AND '08-31'
    GROUP BY ALL HAVING count(*) >= 4
)
SELECT cell_idx, tile, area_km2, a.ndwi AS ndwi_2025, b.ndwi AS ndwi_2026, b.ndwi - a.ndwi AS delta_ndwi,
       if(a.ndwi > 0, if(b.ndwi > 0, 'water', 'dried'), if(b.ndwi > 0, 'flooded', 'land')) AS water_label
FROM summers a JOIN summers b USING (cell_idx) JOIN grid_cells USING (cell_idx)
WHERE a.year = 2025 AND b.year = 2026
