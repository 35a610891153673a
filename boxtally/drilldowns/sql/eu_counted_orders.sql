SELECT market, order_id, customer_id, business_time AS created_at
FROM $counted_orders
WHERE market IN ('es', 'uk') AND business_time IS NOT NULL
