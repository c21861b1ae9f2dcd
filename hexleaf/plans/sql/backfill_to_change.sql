-- uses: vegetation_change
-- reads backfilled_fact in place of fact_measurement
SELECT * FROM vegetation_change
