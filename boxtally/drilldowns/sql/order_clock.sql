SELECT market, entity_id AS order_id, created_at - lag AS business_time,
       date_trunc('day', business_time) + INTERVAL '1 day 1 minute' + lag AS closes_at,
       CAST(business_time - INTERVAL 1 DAY AS DATE) AS day_before,
       CAST(business_time - INTERVAL 1 MONTH AS DATE) AS month_before
FROM (SELECT *, to_hours(IF(market = 'us', 5, 0)) AS lag FROM shop_orders WHERE created_at IS NOT NULL)
