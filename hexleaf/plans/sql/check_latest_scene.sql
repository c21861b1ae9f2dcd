-- uses: dim_scene
SELECT scene_id, tile, observed_on, measured_clear_pct
FROM dim_scene QUALIFY observed_on = max(observed_on) OVER (PARTITION BY tile) AND measured_clear_pct < 10
