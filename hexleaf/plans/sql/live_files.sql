-- uses: commit_actions
SELECT tile, file_path, commit_no AS added_commit, size_bytes, min_cell, max_cell
FROM commit_actions WHERE file_path IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tile, file_path ORDER BY commit_no DESC, line_no DESC) = 1 AND kind = 'add'
