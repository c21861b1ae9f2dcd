-- uses: manifest_build
WITH bands AS (
    SELECT scene_id, unnest(['B03', 'B04', 'B08', 'SCL']) AS band, tile,
           unnest([href_b03, href_b04, href_b08, href_scl]) AS href
    FROM manifest_build
), keyed AS (SELECT *, 'bronze/scene_id=' || scene_id || '/' || band || '.tif' AS object_key FROM bands)
SELECT * FROM keyed ANTI JOIN object_listing USING (object_key)
