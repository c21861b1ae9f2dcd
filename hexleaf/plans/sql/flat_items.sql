-- Every version of every catalog item, flattened.
SELECT DISTINCT
    scene_id, collection_id, indexed_at, bbox,
    CASE WHEN regexp_full_match(props.datetime, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
         THEN try_cast(props.datetime AS timestamptz) END AS captured_at,
    timezone('UTC', captured_at)::date AS capture_day,
    props.grid_code AS tile,
    CASE WHEN isfinite(props.cloud_cover) THEN props.cloud_cover END AS cloud_cover,
    CASE WHEN isfinite(props.nodata_pct) THEN props.nodata_pct END AS nodata_pct,
    assets['green'].href AS href_b03, assets['red'].href AS href_b04,
    assets['nir'].href AS href_b08, assets['scl'].href AS href_scl,
    CASE WHEN props.datetime IS NULL THEN 'missing_datetime'
         WHEN captured_at IS NULL THEN 'bad_datetime'
         WHEN href_b03 || href_b04 || href_b08 || href_scl IS NULL THEN 'missing_asset' END AS reject_reason
FROM catalog_items
