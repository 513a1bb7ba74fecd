-- uses: judged_purchases
SELECT event_id, user_id, app, platform, event_time, day, birth_day, transaction_id, amount_usd
FROM judged_purchases WHERE outcome = 'valid'
