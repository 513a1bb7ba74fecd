-- The stored installs merged with the rows of fetched_installs.
SELECT app, platform, country, acquire_source,
       first(source ORDER BY fetched_at NULLS FIRST, payload_id, row_pos) AS source,
       campaign, adset, install_date,
       last(installs ORDER BY fetched_at NULLS FIRST, payload_id, row_pos) AS installs
FROM (SELECT * FROM stored_installs UNION ALL BY NAME SELECT * FROM fetched_installs)
GROUP BY app, platform, country, acquire_source, campaign, adset, install_date
