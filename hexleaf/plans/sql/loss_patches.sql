-- uses: vegetation_change, cell_neighbours
WITH RECURSIVE lost AS (FROM vegetation_change WHERE label != 'stable'),
reach(cell_idx, other) AS (
    SELECT cell_idx, cell_idx FROM lost
    UNION
    SELECT reach.cell_idx, neighbour_idx FROM reach JOIN cell_neighbours pairs ON pairs.cell_idx = other
    WHERE neighbour_idx IN (SELECT cell_idx FROM lost)
), members AS (SELECT cell_idx, min(other) AS patch_id FROM reach GROUP BY ALL)
SELECT patch_id, lost.tile, count(*) AS n_cells, count(*) FILTER (label = 'conversion') AS n_conversion,
       sum(area_km2) AS area_km2, avg(delta_summer) AS mean_delta, min(delta_summer) AS min_delta
FROM members JOIN lost USING (cell_idx) JOIN grid_cells USING (cell_idx) GROUP BY ALL
