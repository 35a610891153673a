SELECT segment, subscription_type, coalesce(is_active = 1, false) AS active, count(*) AS subscriptions
FROM $us_owned_subscriptions
WHERE segment IS NOT NULL
GROUP BY ALL
