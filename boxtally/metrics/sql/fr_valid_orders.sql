SELECT entity_id AS order_id, customer_id, created_at FROM shop_orders WHERE market = 'fr' AND status_id IN (1, 3)
