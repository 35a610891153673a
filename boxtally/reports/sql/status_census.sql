WITH texts(source_column, market, spelling) AS (
    SELECT 'shop_orders.status', market, status FROM shop_orders
    UNION ALL SELECT 'shop_order_items.product_type', market, product_type FROM shop_order_items
    UNION ALL SELECT 'eu_boxes.payment_status', market, payment_status FROM eu_boxes
    UNION ALL SELECT 'eu_boxes.shipping_status', market, shipping_status FROM eu_boxes
    UNION ALL SELECT 'fr_lines.line_type', 'fr', line_type FROM fr_lines
    UNION ALL SELECT 'fr_lines.sub_active', 'fr', sub_active FROM fr_lines
    UNION ALL SELECT 'subscription_actions.action_name', market, action_name FROM subscription_actions
)
SELECT source_column, market, lower(spelling) AS status_text, count(*) AS row_count,
       count(DISTINCT spelling) AS spellings, count(*) / any_value(all_rows) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY source_column, market) AS all_rows FROM texts)
GROUP BY ALL
