-- uses: player_value_ledger, filter_valid_purchases
WITH RECURSIVE steps AS (
    SELECT app, user_id, struct_pack(event_time, event_id) AS moment,
           unnest([if(new_device = 't', 1, NULL), if(event_name = 'Level Completed', 2, NULL),
                   if(event_name = 'Store Viewed', 3, NULL), if(is_paid, 4, NULL), if(is_paid, 5, NULL)]) AS stage
    FROM (SELECT *, event_id IN (SELECT event_id FROM filter_valid_purchases) AS is_paid FROM app_events)
    WHERE user_id IS NOT NULL AND day <= DATE '2017-03-01'
), reached AS (
    SELECT app, user_id, stage, min(moment) AS moment, min(moment).event_time AS installed_at
    FROM steps WHERE stage = 1 GROUP BY app, user_id, stage
    UNION ALL
    SELECT s.app, s.user_id, s.stage, min(s.moment), r.installed_at
    FROM reached r JOIN steps s ON s.app = r.app AND s.user_id = r.user_id AND s.stage = r.stage + 1
    WHERE s.moment > r.moment GROUP BY ALL
), every_stage AS (
    SELECT app, user_id, platform, source, campaign, unnest([1, 2, 3, 4, 5]) AS stage FROM player_value_ledger
)
SELECT app, platform, source, campaign, stage, count(moment) AS players,
       players / nullif(lag(players) OVER (PARTITION BY app, platform, source, campaign ORDER BY stage), 0)
           AS conversion,
       median(date_diff('microsecond', installed_at, moment.event_time) / 1e6) AS median_seconds
FROM every_stage LEFT JOIN reached USING (app, user_id, stage)
GROUP BY app, platform, source, campaign, stage
