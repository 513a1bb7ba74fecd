-- uses: daily_cohort_horizons
SELECT app, platform, install_date, horizon, players, coalesce(retained, 0) AS retained,
       coalesce(retained, 0) / players AS retention
FROM daily_cohort_horizons
LEFT JOIN (
    SELECT app, platform, birth_day AS install_date, (day - birth_day)::INT AS horizon,
           count(DISTINCT user_id) AS retained
    FROM app_events
    SEMI JOIN (SELECT * FROM app_events WHERE new_device = 't') members USING (app, platform, birth_day, user_id)
    GROUP BY ALL
) USING (app, platform, install_date, horizon)
