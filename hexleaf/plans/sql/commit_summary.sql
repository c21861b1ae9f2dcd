-- uses: commit_actions
WITH commits AS (
    SELECT tile, commit_no, coalesce(first(operation ORDER BY line_no) FILTER (kind = 'commitInfo'), '?') AS operation,
           count(*) FILTER (kind = 'add') AS n_add, count(*) FILTER (kind = 'remove') AS n_remove,
           count(kind) - n_add - n_remove AS n_other, count(*) - count(kind) AS n_ignored
    FROM commit_actions GROUP BY tile, commit_no
), live AS (
    SELECT c.tile, c.commit_no, file_path, size_bytes
    FROM commits c JOIN commit_actions a ON a.tile = c.tile AND a.commit_no <= c.commit_no AND file_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.tile, c.commit_no, file_path ORDER BY a.commit_no DESC, line_no DESC) = 1
        AND kind = 'add'
)
SELECT commits.*, count(file_path) AS live_after, coalesce(sum(size_bytes), 0)::bigint AS bytes_after
FROM commits LEFT JOIN live USING (tile, commit_no) GROUP BY ALL
