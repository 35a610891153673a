-- Every day of every month in which a source row was created, on either business clock.
WITH times AS (
    SELECT created_at FROM shop_orders
    UNION SELECT created_at FROM us_subscriptions
    UNION SELECT created_at FROM us_invitations
    UNION SELECT created_at FROM eu_subscriptions
    UNION SELECT created_at FROM subscription_actions
), months AS (
    SELECT date_trunc('month', created_at) AS first_day FROM times
    UNION SELECT date_trunc('month', created_at - INTERVAL 5 HOUR) FROM times
)
SELECT unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS midnight FROM months
