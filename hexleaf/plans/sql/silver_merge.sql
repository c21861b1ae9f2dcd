-- uses: loaded_rows
SELECT * EXCLUDE (load_no) FROM loaded_rows QUALIFY load_no = max(load_no) OVER (PARTITION BY scene_id, cell_idx)
