-- uses: payload_elements
SELECT payload_id, row_pos, entry_pos, fetched_at,
       try_cast(regexp_extract(element ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
       CASE element ->> 'appName' WHEN 'Tilvo (iOS)' THEN 'tilvo-ios' WHEN 'Tilvo (Android)' THEN 'tilvo-android' END
           AS app_name,
       lower(entry ->> 'countryCode') AS country,
       CASE WHEN length(provider) >= 30 THEN left(split_part(provider, ' ', 1), 30) ELSE provider END AS ad_source,
       coalesce(try_cast(regexp_extract(entry ->> 'revenue', '^-?\d+(\.\d+)?$') AS DECIMAL(18, 6)), 0) AS total_revenue,
       coalesce(try_cast(regexp_extract(entry ->> 'eCPM', '^-?\d+(\.\d+)?$') AS DOUBLE), 0) AS ecpm,
       coalesce(try_cast(regexp_extract(entry ->> 'fillRate', '^-?\d+(\.\d+)?$') AS DOUBLE), 0) AS fill_rate,
       coalesce(try_cast(regexp_extract(entry ->> 'requests', '^-?\d+(\.\d+)?$') AS DOUBLE), 0) AS requests,
       try_cast(regexp_extract(entry ->> 'impressions', '^-?\d+$') AS BIGINT) AS impressions
FROM (
    SELECT *, element ->> 'providerName' AS provider, unnest(json_extract(element, '$.data[*]')) AS entry,
           (generate_subscripts(json_extract(element, '$.data[*]'), 1) - 1)::INT AS entry_pos
    FROM payload_elements WHERE feed = 'ad_revenue'
)
WHERE date IS NOT NULL
