-- uses: all_blocks
WITH entries AS (SELECT * EXCLUDE (pixels), unnest(pixels) AS entry, unnest(range(len(pixels)))::int AS i
                 FROM all_blocks WHERE is_sound)
SELECT origin, scene_id, band, 32 * block_row + i // width AS pixel_row, 32 * block_col + i % width AS pixel_col,
       coalesce(entry, if(origin = 'zones', -1, 0)) AS pixel_value
FROM entries
