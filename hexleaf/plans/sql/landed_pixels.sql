-- Bronze after ingest. Pixels with is_new were landed by it.
-- uses: all_pixels, downsample_bands, manifest_build
WITH before AS (SELECT * EXCLUDE (origin) FROM all_pixels WHERE origin = 'bronze'),
offered AS (
    FROM downsample_bands
    UNION ALL SELECT * EXCLUDE (origin) FROM all_pixels WHERE origin = 'source' AND band = 'SCL'
)
SELECT *, false AS is_new FROM before WHERE band IN ('B03', 'B04', 'B08', 'SCL')
UNION ALL
SELECT *, true FROM offered SEMI JOIN manifest_build USING (scene_id) ANTI JOIN before USING (scene_id, band)
