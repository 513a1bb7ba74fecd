-- uses: ingest_installs
SELECT * FROM ingest_installs WHERE fetched_at::DATE - install_date BETWEEN 0 AND 7
