WITH placed AS (
    SELECT CAST(created_at - INTERVAL 5 HOUR AS DATE) AS fixed_day,
           CAST(timezone('America/New_York', timezone('UTC', created_at)) AS DATE) AS local_day
    FROM $us_order_stores
    WHERE segment IS NOT NULL AND created_at IS NOT NULL
)
SELECT business_day, count(*) FILTER (fixed_day = business_day) AS fixed_orders,
       count(*) FILTER (local_day = business_day) AS local_orders,
       count(*) FILTER (local_day != business_day) AS moved_orders
FROM (SELECT *, unnest(list_distinct([fixed_day, local_day])) AS business_day FROM placed)
GROUP BY ALL
