-- Every row that the ad revenue table holds over two refreshes: which one adds it and which one removes it.
-- uses: ingest_ad_revenue
SELECT * EXCLUDE (payload_id, row_pos, entry_pos, fetched_at), fetched_at::DATE AS added_on,
       CASE WHEN ad_source IS NULL OR ad_source = 'Housedeal' OR added_on = DATE '2017-03-01' THEN NULL
            WHEN added_on IS NULL AND DATE '2017-02-28' - date BETWEEN 0 AND 7 THEN DATE '2017-02-28'
            WHEN DATE '2017-03-01' - date BETWEEN 0 AND 7 THEN DATE '2017-03-01' END AS removed_on
FROM (
    SELECT * FROM stored_ad_revenue
    UNION ALL BY NAME
    SELECT * FROM ingest_ad_revenue
    WHERE fetched_at::DATE IN (DATE '2017-02-28', DATE '2017-03-01') AND fetched_at::DATE - date BETWEEN 0 AND 7
      AND ad_source <> 'Housedeal'
)
