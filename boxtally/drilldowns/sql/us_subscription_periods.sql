SELECT id AS subscription_id, period, CAST(created_at - INTERVAL 5 HOUR AS DATE) AS business_day, created_at
FROM us_subscriptions
JOIN $reporting_periods ON created_at - INTERVAL 5 HOUR >= starts AND created_at - INTERVAL 5 HOUR < ends
