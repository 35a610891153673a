-- Every order that a board counts, with its business time.
SELECT 'us' AS market, segment, order_id, customer_id, created_at - INTERVAL 5 HOUR AS business_time
FROM $us_order_stores
WHERE segment IS NOT NULL
UNION ALL
SELECT market, 'women', entity_id, customer_id, created_at
FROM shop_orders o
WHERE lower(status) IN ('processing', 'pending', 'complete', 'closed')
  AND EXISTS (FROM $eu_product_items i WHERE i.market = o.market AND i.order_id = o.entity_id)
UNION ALL
SELECT 'fr', 'women', order_id, customer_id, created_at
FROM $fr_valid_orders
WHERE order_id IN (SELECT order_id FROM fr_lines WHERE lower(line_type) = 'prod')
