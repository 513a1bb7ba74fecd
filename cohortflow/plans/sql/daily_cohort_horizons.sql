-- Each cohort of new players in the events, once per horizon that it has reached.
SELECT * FROM (
    SELECT app, platform, birth_day AS install_date, unnest([1, 2, 3, 7, 14, 30, 45, 90, 180, 270]) AS horizon,
           count(DISTINCT user_id) AS players
    FROM app_events WHERE new_device = 't' AND user_id IS NOT NULL GROUP BY app, platform, birth_day
)
WHERE horizon <= DATE '2017-03-01' - install_date
