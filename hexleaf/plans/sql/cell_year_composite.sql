-- uses: usable_observations
WITH readings AS (
    SELECT cell_idx, year, list(ndvi_mean) FILTER (in_summer_window) AS summer,
           list(ndvi_mean) FILTER (in_growing_season) AS season
    FROM usable_observations GROUP BY ALL
)
SELECT cell_idx, year, list_median(summer) AS ndvi_summer_median, coalesce(len(summer), 0) AS n_summer_obs,
       list_aggregate(season, 'quantile_cont', 0.9) AS ndvi_season_p90, coalesce(len(season), 0) AS n_season_obs
FROM readings
