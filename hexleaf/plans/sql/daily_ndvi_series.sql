-- uses: usable_observations
WITH points AS (
    SELECT cell_idx, observed_on, count(*) AS n_scenes, sum(ndvi_mean * valid_count) / sum(valid_count) AS ndvi
    FROM usable_observations WHERE abs(ndvi_mean) <= 1 GROUP BY ALL
)
SELECT *, (observed_on - lag(observed_on) OVER days)::int AS gap_days, ndvi - lag(ndvi) OVER days AS ndvi_step
FROM points WINDOW days AS (PARTITION BY cell_idx ORDER BY observed_on)
