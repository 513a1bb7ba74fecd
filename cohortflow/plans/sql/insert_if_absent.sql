-- uses: load_attribution
SELECT * FROM load_attribution
