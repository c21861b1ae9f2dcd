WITH keys AS (
    SELECT DISTINCT load_no, loaded_at, scene_id, cell_idx, observed_on,
           load_no = min(load_no) OVER (PARTITION BY scene_id, cell_idx) AS is_new
    FROM measurement_loads
)
SELECT load_no, max(loaded_at) AS loaded_at, if(load_no = min(load_no) OVER (), 'WRITE', 'MERGE') AS operation,
       count(DISTINCT scene_id) AS n_scenes, count(DISTINCT strftime(observed_on, '%Y-%m')) AS n_months,
       count(*) FILTER (NOT is_new) AS rows_updated, count(*) FILTER (is_new) AS rows_inserted,
       (sum(count(*) FILTER (is_new)) OVER (ORDER BY load_no))::bigint AS rows_after
FROM keys GROUP BY load_no
