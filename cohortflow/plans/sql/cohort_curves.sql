-- Every daily point of every cohort that is large enough to project.
-- uses: cohort_entries
WITH keyed AS (
    SELECT struct_pack(cohort_type, as_of, app, install_date, platform, source, country,
                       acquire_source, campaign, adset) AS cohort,
           installs, greatest(date - install_date, 0) AS age, net
    FROM cohort_entries
), sizes AS (
    SELECT cohort, sum(installs)::BIGINT AS installs, (cohort.as_of - cohort.install_date)::INT AS cohort_age
    FROM keyed GROUP BY cohort HAVING sum(installs) >= if(cohort.cohort_type = 'Country', 11, 5)
)
SELECT cohort, installs, cohort_age, age::INT AS age,
       sum(coalesce(net, 0)) OVER (PARTITION BY cohort ORDER BY age) AS earned
FROM (SELECT *, unnest(range(cohort_age + 1)) AS age FROM sizes)
LEFT JOIN (SELECT cohort, age, sum(net) AS net FROM keyed GROUP BY ALL) USING (cohort, age)
