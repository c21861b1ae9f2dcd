-- uses: vegetation_change, reviewed_labels
WITH names AS (SELECT unnest(['conversion', 'regional', 'rotation_or_stress', 'local_unclassified', 'stable']) AS name),
checked AS (SELECT label, reviewed_label FROM vegetation_change JOIN reviewed_labels USING (cell_idx)),
matrix AS (
    SELECT a.name AS rule_label, b.name AS reviewed_label,
           (SELECT count(*) FROM checked c WHERE c.label = a.name AND c.reviewed_label = b.name) AS n_cells
    FROM names a, names b
)
SELECT *, n_cells / nullif(sum(n_cells) OVER (PARTITION BY reviewed_label), 0) AS share_of_reviewed,
       n_cells / nullif(sum(n_cells) OVER (PARTITION BY rule_label), 0) AS share_of_rule
FROM matrix
