SELECT *, CASE WHEN measured IS NULL THEN 'spend_only' WHEN claimed IS NULL THEN 'installs_only'
               WHEN abs(claimed - measured) * 10 <= measured THEN 'match'
               WHEN claimed > measured THEN 'over' ELSE 'under' END AS status
FROM (
    SELECT date, app, platform,
           if(lower(acquire_source) IN ('pictaro', 'socialo-external'), 'socialo', lower(acquire_source)) AS network,
           sum(claimed)::BIGINT AS claimed, sum(measured)::BIGINT AS measured
    FROM (
        SELECT date, app, platform, acquire_source, coalesce(installs, 0) AS claimed FROM stored_spending
        UNION ALL BY NAME
        SELECT install_date AS date, app, platform, acquire_source, coalesce(installs, 0) AS measured
        FROM stored_installs WHERE source = 'Paid'
    )
    GROUP BY ALL
)
