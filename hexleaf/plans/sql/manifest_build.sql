-- uses: wanted_items
SELECT scene_id, captured_at, tile, cloud_cover, nodata_pct, href_b03, href_b04, href_b08, href_scl
FROM wanted_items
WHERE reject_reason IS NULL AND tile IN (SELECT tile FROM tile_georefs)
