-- uses: manifest_build
WITH shares AS (
    SELECT tile, scene_id, 'cloud_cover' AS measure, cloud_cover AS v FROM manifest_build
    UNION ALL SELECT tile, scene_id, 'nodata_pct', nodata_pct FROM manifest_build
), with_overall AS (
    FROM shares
    UNION ALL SELECT '*', scene_id, measure, v FROM shares
    UNION ALL SELECT '*', NULL, unnest(['cloud_cover', 'nodata_pct']), NULL
)
SELECT tile, measure, count(scene_id) AS n_scenes, count(v) AS n_values, avg(v) AS mean_value,
       stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS p25, median(v) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM with_overall GROUP BY ALL
