SELECT account_id, (fetched_at::DATE - date)::INT AS lag_days, count(*) AS figures,
       count(*) FILTER (reported IS DISTINCT FROM final) AS changed,
       coalesce(sum(reported), 0)::DECIMAL(18, 6) AS spend, coalesce(sum(final), 0)::DECIMAL(18, 6) AS final_spend,
       coalesce(sum(reported), 0) / nullif(sum(final), 0) AS completeness
FROM (
    SELECT *, first_value(reported) OVER (
                  PARTITION BY account_id, date, ad_id, country ORDER BY fetched_at DESC, insight_id DESC) AS final
    FROM (
        SELECT *, try_cast(regexp_extract(date_start, '^\d{4}-\d\d-\d\d$') AS DATE) AS date,
               try_cast(regexp_extract(spend, '^-?\d+(\.\d+)?$') AS DECIMAL(18, 6)) AS reported
        FROM ad_insights
    )
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, date, ad_id, country, fetched_at::DATE
                               ORDER BY fetched_at DESC, insight_id DESC) = 1
)
GROUP BY 1, 2
