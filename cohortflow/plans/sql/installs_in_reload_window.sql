-- uses: ingest_installs
SELECT * FROM ingest_installs WHERE install_date BETWEEN DATE '2017-02-22' AND DATE '2017-03-01'
