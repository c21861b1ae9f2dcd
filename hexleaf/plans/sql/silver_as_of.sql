-- uses: loaded_rows
SELECT * FROM loaded_rows WHERE load_no <= 272 QUALIFY load_no = max(load_no) OVER (PARTITION BY scene_id, cell_idx)
