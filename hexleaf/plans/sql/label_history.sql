-- The change table is worked out in full for every version.
-- uses: loaded_rows, dim_region, cell_neighbours
WITH versions AS (SELECT load_no AS version, row_number() OVER (ORDER BY load_no) AS n FROM loaded_rows GROUP BY 1),
held AS (SELECT *, lead(load_no) OVER (PARTITION BY scene_id, cell_idx ORDER BY load_no) AS ended FROM loaded_rows),
composites AS (
    SELECT version, n, cell_idx, dim_region.tile, year(observed_on) AS year,
           list(ndvi_mean) FILTER (strftime(observed_on, '%m-%d') BETWEEN '06-15' AND '08-31') AS summer,
           quantile_cont(ndvi_mean, 0.9) AS peak
    FROM held JOIN dim_region USING (cell_idx) JOIN versions ON version >= load_no AND version < coalesce(ended, 1e18)
    WHERE is_land AND valid_count > 0 AND coverage_pct >= 70 AND clear_pct >= 70 AND month(observed_on) BETWEEN 5 AND 9
    GROUP BY ALL HAVING len(summer) >= 4
), deltas AS (
    SELECT version, b.n, cell_idx, b.tile, list_median(b.summer) - list_median(a.summer) AS delta,
           b.peak - a.peak AS delta_peak, b.peak
    FROM composites a JOIN composites b USING (version, cell_idx) WHERE a.year = 2025 AND b.year = 2026
), context AS (
    SELECT version, pairs.cell_idx, median(delta) AS around
    FROM cell_neighbours AS pairs JOIN deltas ON deltas.cell_idx = neighbour_idx GROUP BY ALL
), labelled AS (
    SELECT *, CASE WHEN round(delta_peak, 9) <= -0.2 AND round(peak, 9) < 0.35 AND round(delta - around, 9) <= -0.1
                        THEN 'conversion'
                   WHEN coalesce(round(delta, 9) > -0.1, true) THEN 'stable'
                   WHEN round(around, 9) <= -0.05 THEN 'regional'
                   WHEN round(peak, 9) >= 0.5 THEN 'rotation_or_stress'
                   ELSE 'local_unclassified' END AS label
    FROM deltas LEFT JOIN context USING (version, cell_idx)
)
SELECT cell_idx, tile, label, min(version) AS first_load, max(version) AS last_load, count(*) AS n_versions,
       first(delta ORDER BY n) AS first_delta, last(delta ORDER BY n) AS last_delta,
       max(n) = (SELECT max(n) FROM versions) AS is_current
FROM (SELECT *, n - row_number() OVER (PARTITION BY cell_idx, label ORDER BY n) AS spell FROM labelled)
GROUP BY cell_idx, tile, label, spell
