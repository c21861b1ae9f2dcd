-- uses: silver_compute
SELECT * FROM silver_compute
