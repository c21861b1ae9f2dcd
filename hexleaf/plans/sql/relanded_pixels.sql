-- Bronze after a backfill and the replacement of outdated bands, for the scenes that have one.
-- uses: all_pixels, downsample_bands, outdated_bands
WITH kept AS (
    SELECT * EXCLUDE (origin) FROM all_pixels ANTI JOIN outdated_bands USING (scene_id, band)
    WHERE origin = 'bronze' AND band IN ('B03', 'B04', 'B08', 'SCL')
), offered AS (
    FROM downsample_bands
    UNION ALL SELECT * EXCLUDE (origin) FROM all_pixels WHERE origin = 'source' AND band = 'SCL'
)
SELECT *, true AS is_new
FROM (FROM kept UNION ALL FROM offered ANTI JOIN kept USING (scene_id, band)) SEMI JOIN outdated_bands USING (scene_id)
