-- uses: audit_payloads
WITH landed AS (
    SELECT fetched_at::DATE AS run_date, feed, app, platform, channel, body, status, row_count, count(*) AS copies
    FROM vendor_payloads JOIN audit_payloads USING (payload_id, feed) GROUP BY ALL
), requests AS (
    SELECT app, platform, unnest(['installs', 'revenue', 'revenue', 'revenue', 'revenue']) AS feed,
           unnest([NULL, NULL, 'Socialo', 'Pictaro', 'Socialo-External']) AS channel
    FROM (SELECT app, unnest(['iOS', 'Android']) AS platform FROM (SELECT unnest(['Tilvo', 'Gemra', 'Fernix']) AS app))
    UNION ALL SELECT NULL, NULL, 'network_spend', NULL
), counted AS (
    SELECT run_date, feed, app, platform, channel,
           coalesce(sum(copies) FILTER (status = 'error'), 0)::BIGINT AS errors,
           count(*) FILTER (status <> 'error') AS pages, coalesce(sum(row_count), 0)::BIGINT AS row_count,
           max(CASE WHEN feed = 'network_spend' AND status <> 'error'
                    THEN try_cast(regexp_extract(body ->> '$.total_pages', '^-?\d+$') AS BIGINT) END) AS expected_pages,
           bool_or(status = 'truncated') AS is_truncated
    FROM (FROM landed UNION ALL BY NAME FROM requests, (SELECT DISTINCT run_date FROM landed))
    GROUP BY ALL
)
SELECT * EXCLUDE (is_truncated), expected_pages - least(pages, expected_pages) AS missing_pages,
       CASE WHEN errors + pages = 0 THEN 'missing' WHEN pages = 0 THEN 'failed'
            WHEN missing_pages > 0 OR is_truncated THEN 'incomplete'
            WHEN row_count = 0 THEN 'empty' ELSE 'complete' END AS status
FROM counted
