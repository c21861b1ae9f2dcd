-- uses: live_files
WITH pairs AS (
    SELECT *, cell_idx BETWEEN min_cell AND max_cell OR min_cell IS NULL OR max_cell IS NULL AS is_read
    FROM grid_cells LEFT JOIN live_files USING (tile)
)
SELECT cell_idx, tile, count(file_path) AS n_live, count(file_path) FILTER (is_read) AS n_to_read,
       coalesce(sum(size_bytes) FILTER (is_read), 0)::bigint AS bytes_to_read
FROM pairs GROUP BY ALL
