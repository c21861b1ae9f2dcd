-- uses: fact_measurement
SELECT tile, max(observed_on) AS latest, (DATE '2026-10-01' - latest)::int AS age_days
FROM fact_measurement GROUP BY tile HAVING latest < DATE '2026-09-17'
