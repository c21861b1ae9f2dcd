-- uses: silver_merge
SELECT * EXCLUDE (year_month) FROM silver_merge WHERE valid_count > 0
