-- uses: load_attribution
SELECT ad_network, sub_publisher_id,
       count(DISTINCT mat_id) FILTER (record_type = 'install') AS installs,
       count(*) FILTER (record_type = 'event') AS purchases,
       count(*) FILTER (record_type = 'event' AND purchase_validation_status = 1) AS invalid_purchases,
       count(DISTINCT mat_id) FILTER (verified) AS payers,
       coalesce(sum(revenue_usd) FILTER (verified AND event_date - install_date BETWEEN 0 AND 7), 0)::DECIMAL(18, 6)
           AS d7_revenue,
       d7_revenue / nullif(installs, 0) AS d7_arpu, invalid_purchases / nullif(purchases, 0) AS invalid_share
FROM (SELECT *, record_type = 'event' AND purchase_validation_status = 0 AS verified FROM load_attribution)
GROUP BY 1, 2
