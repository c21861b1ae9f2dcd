WITH keys AS (
    SELECT 'catalog_items' AS table_name, scene_id, count(*) AS n FROM catalog_items GROUP BY scene_id
    UNION ALL SELECT 'source_blocks', scene_id, count(*) FROM source_blocks GROUP BY scene_id, band, block_row, block_col
    UNION ALL SELECT 'bronze_blocks', scene_id, count(*) FROM bronze_blocks GROUP BY scene_id, band, block_row, block_col
    UNION ALL SELECT 'measurement_loads', scene_id, count(*) FROM measurement_loads GROUP BY load_no, scene_id, cell_idx
)
SELECT table_name, scene_id, count(*) AS n_keys, sum(n - 1)::bigint AS n_extra_rows, max(n) AS max_copies
FROM keys WHERE n > 1 GROUP BY ALL
