-- uses: vegetation_change, ring_edges
WITH inside AS (
    SELECT polygon_id, cell_idx
    FROM ring_edges JOIN vegetation_change c ON c.lat >= least(a.lat, b.lat) AND c.lat < greatest(a.lat, b.lat)
    WHERE c.lon < a.lon + (c.lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
    GROUP BY ALL HAVING count(*) % 2 = 1
), members AS (FROM inside JOIN vegetation_change USING (cell_idx) JOIN grid_cells USING (cell_idx))
SELECT polygon_id, area_kind, area_name, count(cell_idx) AS n_cells, count(*) FILTER (label != 'stable') AS n_loss_cells,
       coalesce(sum(area_km2) FILTER (label != 'stable'), 0) AS loss_km2, median(delta_summer) AS median_delta,
       first(cell_idx ORDER BY loss_rank, cell_idx) AS worst_cell
FROM area_polygons SEMI JOIN ring_edges USING (polygon_id) LEFT JOIN members USING (polygon_id)
GROUP BY ALL
