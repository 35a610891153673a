WITH marked AS (
    SELECT o.order_id, o.created_at, o.revenue,
           CASE WHEN o.customer_id IS NULL THEN 'guest'
                WHEN bool_or(started_at <= o.created_at AND (ended_at IS NULL OR ended_at > o.created_at))
                    THEN 'subscriber'
                WHEN bool_or(started_at <= o.created_at) THEN 'former'
                ELSE 'non_subscriber'
           END AS buyer_state
    FROM $us_order_stores o
    LEFT JOIN $us_recurring_spans s ON s.customer_id = o.customer_id
    WHERE o.segment IS NOT NULL AND o.created_at IS NOT NULL
    GROUP BY o.order_id, o.customer_id, o.created_at, o.revenue
)
SELECT CAST(date_trunc('month', created_at - INTERVAL 5 HOUR) AS DATE) AS month_start, buyer_state,
       count(*) AS order_count, CAST(sum(revenue) AS DECIMAL(22, 4)) AS revenue
FROM marked
GROUP BY ALL
