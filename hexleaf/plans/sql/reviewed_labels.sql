-- Each cell's latest usable verdict.
SELECT cell_idx, lower(trim(verdict, ' ')) AS reviewed_label
FROM spot_checks
WHERE reviewed_label IN ('conversion', 'regional', 'rotation_or_stress', 'local_unclassified', 'stable')
QUALIFY row_number() OVER (PARTITION BY cell_idx ORDER BY checked_at DESC, check_id DESC) = 1
