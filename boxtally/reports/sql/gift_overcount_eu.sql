SELECT market, CAST(date_trunc('month', created_at) AS DATE) AS month_start,
       count(DISTINCT subscription_id) AS subscriptions,
       count(DISTINCT subscription_id) FILTER (metric = 'new_gift') AS gift_subscriptions,
       count(*) FILTER (metric = 'new_gift') AS published_gifts,
       published_gifts - gift_subscriptions AS overcount
FROM $eu_card_pairs
WHERE created_at IS NOT NULL
GROUP BY market, month_start
