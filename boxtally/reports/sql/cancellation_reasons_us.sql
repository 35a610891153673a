WITH latest AS (
    SELECT s.segment, CAST(date_trunc('month', a.created_at - INTERVAL 5 HOUR) AS DATE) AS month_start,
           cancellation_reason
    FROM subscription_actions a
    JOIN $us_owned_subscriptions s ON s.id = a.subscription_id
    WHERE a.market = 'us' AND a.created_at IS NOT NULL AND s.segment IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.id, month_start ORDER BY a.created_at DESC, cancellation_reason NULLS LAST
    ) = 1
)
SELECT segment, month_start, cancellation_reason, count(*) AS subscriptions,
       count(*) / sum(count(*)) OVER (PARTITION BY segment, month_start) AS share
FROM latest
GROUP BY segment, month_start, cancellation_reason
