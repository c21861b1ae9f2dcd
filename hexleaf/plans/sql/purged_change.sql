-- uses: vegetation_change
-- reads purged_fact in place of fact_measurement
SELECT * FROM vegetation_change
