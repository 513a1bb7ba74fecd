-- uses: ad_revenue_turnover
SELECT end_date - 7 AS start_date, end_date,
       (SELECT count(*) FROM ad_revenue_turnover WHERE removed_on = end_date) AS rows_deleted,
       (SELECT count(*) FROM ad_revenue_turnover WHERE added_on = end_date) AS rows_inserted
FROM (SELECT unnest([DATE '2017-02-28', DATE '2017-03-01']) AS end_date)
