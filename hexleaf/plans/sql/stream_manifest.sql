-- uses: manifest_build
SELECT * FROM manifest_build
