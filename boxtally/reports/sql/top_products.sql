WITH counts AS (
    SELECT market, period, sku, count(DISTINCT order_id) AS order_count
    FROM (SELECT *, created_at - to_hours(IF(market = 'us', 5, 0)) AS business_time FROM $sold_items)
    JOIN $reporting_periods ON business_time >= starts AND business_time < ends
    WHERE sku IS NOT NULL
    GROUP BY ALL
)
SELECT market, period,
       CAST(row_number() OVER (PARTITION BY market, period ORDER BY order_count DESC, sku) AS INTEGER) AS place,
       sku, order_count
FROM counts
QUALIFY place <= 10
