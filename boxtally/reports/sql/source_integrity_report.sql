WITH links(link, child, parent) AS (
    SELECT 'shop_order_items.order_id', c.order_id, p.entity_id
    FROM shop_order_items c LEFT JOIN shop_orders p ON p.market = c.market AND p.entity_id = c.order_id
    UNION ALL
    SELECT 'eu_subscriptions.order_id', c.order_id, p.entity_id
    FROM eu_subscriptions c LEFT JOIN shop_orders p ON p.market = c.market AND p.entity_id = c.order_id
    UNION ALL
    SELECT 'eu_giftcards.order_id', c.order_id, p.entity_id
    FROM eu_giftcards c LEFT JOIN shop_orders p ON p.market = c.market AND p.entity_id = c.order_id
    UNION ALL
    SELECT 'fr_lines.order_id', c.order_id, p.entity_id
    FROM fr_lines c LEFT JOIN shop_orders p ON p.market = 'fr' AND p.entity_id = c.order_id
    UNION ALL
    SELECT 'eu_boxes.subscription_id', c.subscription_id, p.subscription_id
    FROM eu_boxes c LEFT JOIN eu_subscriptions p ON p.market = c.market AND p.subscription_id = c.subscription_id
    UNION ALL
    SELECT 'us_subscriptions.customer_subscription_profile_id', c.customer_subscription_profile_id, p.id
    FROM us_subscriptions c LEFT JOIN us_profiles p ON p.id = c.customer_subscription_profile_id
    UNION ALL
    SELECT 'fr_line_boxes.order_detail_id', c.order_detail_id, p.id
    FROM fr_line_boxes c LEFT JOIN fr_lines p ON p.id = c.order_detail_id
    UNION ALL
    SELECT 'subscription_actions.subscription_id', c.subscription_id, p.id
    FROM subscription_actions c LEFT JOIN us_subscriptions p ON p.id = c.subscription_id
    WHERE c.market = 'us'
    UNION ALL
    SELECT 'subscription_actions.order_detail_id', c.order_detail_id, p.id
    FROM subscription_actions c LEFT JOIN fr_lines p ON p.id = c.order_detail_id
    WHERE c.market = 'fr'
)
SELECT every_link.link, count(links.link) AS child_rows, count(links.link) - count(child) AS null_rows,
       count(child) - count(parent) AS orphan_rows
FROM (VALUES
    ('shop_order_items.order_id'),
    ('eu_subscriptions.order_id'),
    ('eu_giftcards.order_id'),
    ('fr_lines.order_id'),
    ('eu_boxes.subscription_id'),
    ('us_subscriptions.customer_subscription_profile_id'),
    ('fr_line_boxes.order_detail_id'),
    ('subscription_actions.subscription_id'),
    ('subscription_actions.order_detail_id')
) AS every_link(link)
LEFT JOIN links ON links.link = every_link.link
GROUP BY ALL
