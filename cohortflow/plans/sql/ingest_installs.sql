-- uses: analytics_segments
SELECT * EXCLUDE (feed, element),
       try_cast(regexp_extract(element ->> 'day', '^\d{4}-\d\d-\d\d$') AS DATE) AS install_date,
       try_cast(regexp_extract(element ->> 'users', '^-?\d+$') AS BIGINT) AS installs
FROM analytics_segments
WHERE feed = 'installs' AND install_date IS NOT NULL
