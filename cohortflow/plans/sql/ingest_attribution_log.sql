-- uses: timed_log
SELECT log_id, fetched_at, record_type, site_name AS app, sdk AS platform,
       installed::DATE AS install_date, strftime(installed, '%H:%M:%S') AS install_time,
       publisher_name AS ad_network, campaign_name AS campaign,
       publisher_sub_campaign_name AS publisher_campaign, advertiser_sub_campaign_name AS my_campaign,
       publisher_sub_publisher_name AS sub_publisher, publisher_sub_publisher_id AS sub_publisher_id,
       publisher_sub_site_name AS sub_site, publisher_sub_site_id AS sub_site_id,
       publisher_sub1, ios_ifa, google_aid, mat_id,
       happened::DATE AS event_date, strftime(happened, '%H:%M:%S') AS event_time,
       CASE WHEN record_type = 'install' THEN 0
            ELSE try_cast(regexp_extract(revenue_usd, '^-?\d+(\.\d+)?$') AS DECIMAL(18, 6)) END AS revenue_usd,
       CASE WHEN record_type = 'install' THEN 1
            ELSE try_cast(regexp_extract(purchase_validation_status, '^-?\d+$') AS INT) END
           AS purchase_validation_status
FROM timed_log
WHERE publisher_name IN ('VidMoth', 'Adlark', 'Tapwren', 'Zestmob', 'Brightwisp')
