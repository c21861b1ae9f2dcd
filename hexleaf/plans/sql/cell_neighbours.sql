SELECT a.cell_idx, b.cell_idx AS neighbour_idx
FROM grid_cells a JOIN grid_cells b USING (tile)
WHERE abs(a.hex_q - b.hex_q) + abs(a.hex_r - b.hex_r) + abs(a.hex_q + a.hex_r - b.hex_q - b.hex_r) = 2
