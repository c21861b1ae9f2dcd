-- uses: manifest_build
SELECT *, timezone('UTC', captured_at)::date AS observed_on FROM manifest_build
