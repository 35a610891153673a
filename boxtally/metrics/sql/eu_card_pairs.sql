-- Each Spanish and UK subscription once per gift-card row of its order, or once if there is none.
SELECT s.market, s.subscription_id, s.created_at, s.loaded_at,
       IF(g.giftcard_id IS NULL, 'new_self', 'new_gift') AS metric
FROM eu_subscriptions s
LEFT JOIN eu_giftcards g ON g.market = s.market AND g.order_id = s.order_id
WHERE s.market IN ('es', 'uk')
