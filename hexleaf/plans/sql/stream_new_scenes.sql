-- uses: backfilled_fact
SELECT * FROM backfilled_fact
