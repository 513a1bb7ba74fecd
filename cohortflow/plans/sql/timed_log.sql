-- The attribution log with the wall clock of its two time stamps.
SELECT *,
       CASE WHEN regexp_full_match(created, stamp) THEN try_cast(left(created, 19) AS TIMESTAMP) END AS happened,
       CASE WHEN regexp_full_match(coalesce(install_created, created), stamp)
            THEN try_cast(left(coalesce(install_created, created), 19) AS TIMESTAMP) END AS installed
FROM (SELECT *, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?' AS stamp FROM attribution_log)
