-- uses: dated_scenes
SELECT tile, strftime(observed_on, '%Y-%m') AS year_month, scene_id, captured_at, cloud_cover, nodata_pct,
       count(*) OVER (PARTITION BY tile, year_month) AS n_candidates
FROM dated_scenes WHERE nodata_pct < 5
QUALIFY row_number() OVER (PARTITION BY tile, year_month ORDER BY cloud_cover, captured_at, scene_id) = 1
