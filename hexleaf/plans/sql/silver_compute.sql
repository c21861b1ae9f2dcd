-- uses: measured_scenes
SELECT * EXCLUDE (was_complete) FROM measured_scenes WHERE was_complete
