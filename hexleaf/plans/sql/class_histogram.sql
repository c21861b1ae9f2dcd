-- uses: all_pixels
WITH counts AS (
    SELECT scene_id, pixel_value AS scl, count(*) AS n FROM all_pixels WHERE origin = 'bronze' AND band = 'SCL' GROUP BY ALL
), known AS (
    SELECT scene_id, unnest(range(12))::int AS scl,
           unnest(['no_data', 'saturated', 'dark', 'cloud_shadow', 'vegetation', 'not_vegetated', 'water',
                   'unclassified', 'cloud_medium', 'cloud_high', 'thin_cirrus', 'snow']) AS name
    FROM (SELECT DISTINCT scene_id FROM counts)
)
SELECT scene_id, scl, coalesce(name, '?') AS class_name, coalesce(n, 0) AS n_pixels,
       100 * n_pixels / sum(n) OVER (PARTITION BY scene_id) AS share_pct
FROM counts FULL JOIN known USING (scene_id, scl)
