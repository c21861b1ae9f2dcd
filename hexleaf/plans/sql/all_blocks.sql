-- Every distinct block of the three block tables. A zone raster goes by the name of its tile.
WITH blocks AS (
    SELECT 'source' AS origin, * FROM source_blocks
    UNION SELECT 'bronze', * FROM bronze_blocks
    UNION SELECT 'zones', tile, '', * EXCLUDE (tile) FROM zone_blocks
)
SELECT *, (least(block_row, block_col) >= 0 AND least(height, width) >= 1 AND greatest(height, width) <= 32
           AND len(pixels) = height::bigint * width) IS TRUE AS is_sound
FROM blocks
