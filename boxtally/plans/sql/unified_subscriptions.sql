SELECT 'us' AS market, s.id AS subscription_id, o.segment,
       s.subscription_type IS NOT DISTINCT FROM 3 AS is_recurring,
       s.subscription_type IS NOT DISTINCT FROM 4 AS is_gift,
       s.id IN (SELECT id FROM $us_live_subscriptions WHERE segment IS NOT NULL) AS is_live,
       CAST(s.created_at - INTERVAL 5 HOUR AS DATE) AS started_on
FROM us_subscriptions s
LEFT JOIN $us_owned_subscriptions o USING (id)
UNION ALL
SELECT market, subscription_id, 'women', coalesce(duration < 0, false),
       EXISTS (FROM eu_giftcards g WHERE g.market = s.market AND g.order_id = s.order_id AND giftcard_id IS NOT NULL),
       EXISTS (FROM $live_roster_eu r WHERE r.market = s.market AND r.subscription_id = s.subscription_id),
       CAST(created_at AS DATE)
FROM eu_subscriptions s
WHERE market IN ('es', 'uk')
UNION ALL
SELECT 'fr', l.id, 'women', coalesce(quantity < 0, false), coalesce(gift_card_id != 0, false),
       l.id IN (SELECT line_id FROM $live_roster_fr), CAST(o.created_at AS DATE)
FROM fr_lines l
LEFT JOIN shop_orders o ON o.market = 'fr' AND o.entity_id = l.order_id
WHERE lower(line_type) = 'sub'
