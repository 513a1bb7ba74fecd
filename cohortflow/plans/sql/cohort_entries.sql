-- Install and revenue rows under their cohort's key, for every grain and as-of date. Only revenue has a date.
-- uses: stored_installs as installs_table, run_date as as_of_dates, revenue_with_net
WITH entries AS (
    SELECT * REPLACE (lower(country) AS country), campaign ILIKE '%ww%' AS worldwide
    FROM (SELECT * FROM installs_table UNION ALL BY NAME SELECT * FROM revenue_with_net)
    JOIN as_of_dates ON install_date < as_of
), recent AS (
    SELECT * REPLACE (if(worldwide, 'ww', country) AS country,
                      if(acquire_source IN ('Pictaro', 'Socialo-External'), 'Socialo', acquire_source)
                          AS acquire_source)
    FROM entries WHERE source = 'Paid' AND install_date >= as_of - INTERVAL 5 MONTH
)
SELECT 'Adset' AS cohort_type, as_of, app, install_date, platform, source, country, acquire_source, campaign, adset,
       installs, date, net
FROM recent
UNION ALL BY NAME
SELECT 'Acquire Source' AS cohort_type, as_of, app, install_date, platform, country, acquire_source, installs, date, net
FROM recent
UNION ALL BY NAME
SELECT 'Country' AS cohort_type, as_of, app, install_date, platform, source,
       if(worldwide AND country <> 'us', 'ww', country) AS country, installs, date, net
FROM entries WHERE source = 'Paid' OR (source = 'Organic' AND entries.country = 'us')
