-- uses: ad_revenue_candidates
SELECT DATE '2017-02-22' AS start_date, DATE '2017-03-01' AS end_date,
       count(*) FILTER (NOT is_fetched) AS rows_deleted, count(*) FILTER (is_fetched) AS rows_inserted
FROM ad_revenue_candidates WHERE replaceable
