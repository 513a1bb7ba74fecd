-- uses: ingest_installs
SELECT s.*, max(fetched_at) AS last_reported
FROM stored_installs s
LEFT JOIN ingest_installs USING (app, platform, install_date, country, acquire_source, campaign, adset)
WHERE install_date BETWEEN DATE '2017-02-22' AND DATE '2017-03-01'
GROUP BY ALL HAVING count(*) FILTER (fetched_at >= TIMESTAMP '2017-03-01') = 0
