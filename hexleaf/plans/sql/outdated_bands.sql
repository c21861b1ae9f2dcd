-- uses: all_pixels, downsample_bands, raster_meta
WITH landed AS (SELECT * EXCLUDE (origin) FROM all_pixels WHERE origin = 'bronze'),
offered AS (
    FROM downsample_bands
    UNION ALL SELECT * EXCLUDE (origin) FROM all_pixels WHERE origin = 'source' AND band = 'SCL'
)
SELECT DISTINCT scene_id, band FROM (FROM offered EXCEPT FROM landed) SEMI JOIN landed USING (scene_id, band)
SEMI JOIN (FROM raster_meta WHERE origin = 'source' AND is_whole) USING (scene_id, band)
