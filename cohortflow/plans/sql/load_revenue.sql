-- uses: ingest_revenue
SELECT app, platform, country, acquire_source, source, campaign, adset, install_date, date,
       if(arrives, latest.occurrences, occurrences) AS occurrences, amount_usd,
       if(arrives, latest.revenue, revenue) AS revenue
FROM (
    SELECT *, count(fetched_at) OVER same_key > 0 AS arrives, row_number() OVER same_key AS place,
           last_value({occurrences: occurrences, revenue: revenue}) OVER same_key AS latest
    FROM (
        SELECT * FROM stored_revenue
        UNION ALL BY NAME
        SELECT * FROM ingest_revenue
        WHERE date BETWEEN DATE '2017-02-22' AND DATE '2017-03-01'
          AND install_date BETWEEN DATE '2015-07-01' AND DATE '2017-03-01'
    )
    WINDOW same_key AS (
        PARTITION BY app, platform, install_date, country, acquire_source, campaign, adset, date, amount_usd
        ORDER BY fetched_at NULLS FIRST, payload_id, row_pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
WHERE fetched_at IS NULL OR place = 1
