WITH segments AS (
    SELECT date, app || ' ' || platform AS segment, round(coalesce(sum(spend), 0), 2)::DOUBLE AS cost,
           round((coalesce(sum(spend), 0) / nullif(sum(installs), 0))::DECIMAL(38, 6), 2)::DOUBLE AS cpi
    FROM stored_spending WHERE date >= DATE '2017-01-01' AND marketing_type <> 'Brand' GROUP BY date, app, platform
)
SELECT date,
       coalesce(max(cost) FILTER (segment = 'Tilvo iOS'), 0) AS tilvo_ios_spend,
       coalesce(max(cost) FILTER (segment = 'Tilvo Android'), 0) AS tilvo_android_spend,
       max(cpi) FILTER (segment = 'Tilvo iOS') AS tilvo_ios_cpi,
       max(cpi) FILTER (segment = 'Tilvo Android') AS tilvo_android_cpi,
       coalesce(max(cost) FILTER (segment = 'Gemra iOS'), 0) AS gemra_ios_spend,
       coalesce(max(cost) FILTER (segment = 'Gemra Android'), 0) AS gemra_android_spend,
       max(cpi) FILTER (segment = 'Gemra iOS') AS gemra_ios_cpi,
       max(cpi) FILTER (segment = 'Gemra Android') AS gemra_android_cpi,
       coalesce(max(cost) FILTER (segment = 'Fernix iOS'), 0) AS fernix_ios_spend,
       coalesce(max(cost) FILTER (segment = 'Fernix Android'), 0) AS fernix_android_spend,
       max(cpi) FILTER (segment = 'Fernix iOS') AS fernix_ios_cpi,
       max(cpi) FILTER (segment = 'Fernix Android') AS fernix_android_cpi
FROM segments GROUP BY date
