-- Each purchase event once, with its price, its receipt and the first rule that it breaks.
SELECT *,
       CASE WHEN (day <= DATE '2017-03-01' AND birth_day BETWEEN DATE '2015-07-01' AND DATE '2017-03-01') IS NOT TRUE
                THEN 'dates'
            WHEN NOT (app = 'Tilvo' AND event_name = 'Purchase Made'
                      OR app IN ('Gemra', 'Fernix') AND event_name = 'PurchaseMade') THEN 'event_name'
            WHEN platform = 'iOS' AND jailbroken IS DISTINCT FROM 'No' THEN 'jailbroken'
            WHEN app <> 'Fernix' AND coalesce(transaction_id, 'null') IN ('null', '<null>') THEN 'transaction'
            WHEN app = 'Tilvo' AND attributes['a:State'] IN ('Pending Purchase', 'Restored Purchase') THEN 'state'
            WHEN app = 'Tilvo' AND attributes['a:Type'] = 'Subscription' THEN 'state'
            WHEN app = 'Gemra' AND attributes['a:IsValidPurchase'] <> 'True' THEN 'state'
            WHEN app = 'Fernix' AND attributes['a:CompletionType'] IS DISTINCT FROM 'Success' THEN 'state'
            ELSE 'valid' END AS outcome,
       try_cast(regexp_extract(replace(price, ',', '.'), '^-?\d+(\.\d+)?$') AS DECIMAL(18, 6)) AS amount_usd
FROM (
    SELECT DISTINCT ON (event_id) *,
           attributes[if(platform = 'iOS', 'n:', 'a:')
                      || CASE app WHEN 'Tilvo' THEN 'Transaction ID' WHEN 'Gemra' THEN 'TransactionIdentifier' END]
               AS transaction_id,
           attributes[CASE app WHEN 'Tilvo' THEN 'a:Amount (USD)' WHEN 'Gemra' THEN 'a:AmountUSD'
                               WHEN 'Fernix' THEN 'a:Price_USD' END] AS price
    FROM app_events WHERE event_name IN ('Purchase Made', 'PurchaseMade')
)
