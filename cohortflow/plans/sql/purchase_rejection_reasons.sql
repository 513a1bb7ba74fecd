-- uses: judged_purchases
SELECT app, platform, day, outcome, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY app, platform, day) AS share
FROM judged_purchases GROUP BY app, platform, day, outcome
