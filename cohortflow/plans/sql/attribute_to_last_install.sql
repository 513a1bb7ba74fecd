-- uses: load_attribution
WITH records AS (
    SELECT *, event_date + event_time::TIME AS moment,
           lower(list_filter([ios_ifa, google_aid, mat_id], lambda id: regexp_matches(id, '[^0-]'))[1]) AS device
    FROM load_attribution
)
SELECT e.log_id, e.ad_network, e.revenue_usd, i.log_id AS install_log_id, i.ad_network AS credited_network,
       date_diff('second', i.moment, e.moment) AS seconds_since
FROM (SELECT * FROM records WHERE record_type = 'event') e
LEFT JOIN (SELECT * FROM records WHERE record_type = 'install') i
    ON i.device = e.device AND i.app = e.app AND i.moment <= e.moment
QUALIFY row_number() OVER (PARTITION BY e.log_id ORDER BY i.moment DESC, i.log_id DESC) = 1
