-- uses: loaded_rows, fact_measurement
WITH existing AS (
    SELECT * EXCLUDE (year_month, load_no) FROM loaded_rows WHERE load_no <= 607
    QUALIFY load_no = max(load_no) OVER (PARTITION BY scene_id, cell_idx) AND valid_count > 0
), recent AS (
    FROM fact_measurement WHERE coalesce(observed_on >= (SELECT max(observed_on) - 30 FROM existing), true)
)
SELECT * FROM existing ANTI JOIN recent USING (scene_id, cell_idx) UNION ALL FROM recent
