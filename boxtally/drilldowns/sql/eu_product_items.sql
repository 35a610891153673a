SELECT market, order_id, sku
FROM shop_order_items
WHERE market IN ('es', 'uk') AND NOT starts_with(lower(sku), market || '-jbx')
  AND NOT starts_with(lower(sku), 'giftcard')
