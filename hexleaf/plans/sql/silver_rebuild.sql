-- uses: silver_merge, silver_compute
SELECT table_state, year_month, count(*) AS n_rows, count(DISTINCT scene_id) AS n_scenes,
       count(*) FILTER (valid_count > 0) AS n_fact_rows, sum(valid_count)::bigint AS valid_pixels,
       avg(ndvi_mean) AS ndvi_avg
FROM (SELECT 'before' AS table_state, * FROM silver_merge UNION ALL SELECT 'after', * FROM silver_compute)
GROUP BY ALL
