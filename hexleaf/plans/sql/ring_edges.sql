-- The edges of every usable ring, in degrees.
WITH usable AS (
    FROM area_polygons
    WHERE len(list_distinct(ring)) >= 3
      AND len(list_filter(ring, lambda v: abs(v.lon) <= 180 AND v.lat BETWEEN -80 AND 84)) = len(ring)
)
SELECT polygon_id, tile, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM usable
