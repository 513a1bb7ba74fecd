-- uses: ingest_ad_insights, ingest_network_spend
SELECT * FROM (SELECT * FROM ingest_ad_insights UNION ALL BY NAME SELECT * FROM ingest_network_spend)
WHERE date BETWEEN DATE '2017-02-22' AND DATE '2017-03-01'
