WITH bands AS (
    SELECT substr(split_part(object_key, '/', 2), 10) AS scene_id, object_key, min(modified_at) AS landed_at
    FROM object_listing WHERE regexp_full_match(object_key, 'bronze/scene_id=[^/]+/(B03|B04|B08|SCL)\.tif')
    GROUP BY ALL
)
SELECT scene_id, count(*)::int AS n_bands, count(*) = 4 AS is_complete, min(landed_at) AS first_landed_at,
       if(count(*) = 4, max(landed_at), NULL) AS completed_at
FROM bands GROUP BY ALL
