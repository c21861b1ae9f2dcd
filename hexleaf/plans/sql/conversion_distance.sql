-- uses: vegetation_change, cell_neighbours, dim_region
WITH RECURSIVE land AS (FROM dim_region WHERE is_land),
reached(cell_idx, hops, nearest_conversion) USING KEY (cell_idx) AS (
    SELECT cell_idx, 0, cell_idx FROM vegetation_change WHERE label = 'conversion'
    UNION ALL
    SELECT neighbour_idx, min(hops) + 1, min(nearest_conversion) FROM reached JOIN cell_neighbours USING (cell_idx)
    WHERE neighbour_idx IN (SELECT cell_idx FROM land) AND neighbour_idx NOT IN (SELECT cell_idx FROM recurring.reached)
    GROUP BY neighbour_idx
)
SELECT cell_idx, tile, hops, nearest_conversion FROM land LEFT JOIN reached USING (cell_idx)
