-- uses: vegetation_change, reviewed_labels
WITH trials AS (
    FROM unnest([30, 35, 40, 45, 50]) a(peak_max), unnest([-30, -20, -10]) b(delta_peak_max),
         unnest([-15, -10, -5]) c(excess_max), unnest([-10, -5, 0]) d(neighbour_max)
), checked AS (
    SELECT *, round(delta_summer, 9) <= -0.1 AS fell FROM vegetation_change JOIN reviewed_labels USING (cell_idx)
), scores AS (
    SELECT trials.*, count(cell_idx) AS n_checked,
           count(*) FILTER (reviewed_label = CASE
               WHEN round(delta_peak, 9) <= delta_peak_max / 100 AND round(peak_2026, 9) < peak_max / 100
                    AND round(local_excess, 9) <= excess_max / 100 THEN 'conversion'
               WHEN fell AND round(neighbour_delta_summer, 9) <= neighbour_max / 100 THEN 'regional'
               WHEN fell THEN if(round(peak_2026, 9) >= 0.5, 'rotation_or_stress', 'local_unclassified')
               ELSE 'stable' END) AS n_agree
    FROM trials LEFT JOIN checked ON true GROUP BY ALL
)
SELECT *, n_agree / nullif(n_checked, 0) AS accuracy, (rank() OVER (ORDER BY n_agree DESC))::int AS fit_rank FROM scores
