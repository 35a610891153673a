SELECT market, subscription_id, period, created_at
FROM eu_subscriptions
JOIN $reporting_periods ON created_at >= starts AND created_at < ends
WHERE market IN ('es', 'uk')
