-- uses: measured_scenes
-- reads relanded_pixels in place of landed_pixels
SELECT * FROM measured_scenes
