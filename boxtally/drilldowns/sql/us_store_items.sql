SELECT order_id, sku, store_id, price
FROM shop_order_items
WHERE market = 'us' AND store_id IS NOT NULL AND price > 0 AND lower(product_type) IN ('simple', 'configurable')
