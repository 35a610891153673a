-- Paid goods of orders that went through, with the order's time.
SELECT i.market, i.order_id, lower(i.sku) AS sku, i.store_id, i.price, o.created_at
FROM shop_order_items i
JOIN shop_orders o ON o.market = i.market AND o.entity_id = i.order_id
WHERE i.market IN ('us', 'es', 'uk')
  AND lower(o.status) IN ('complete', 'processing')
  AND lower(i.product_type) IN ('simple', 'configurable')
  AND i.price > 0
