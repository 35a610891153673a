SELECT market, subscription_id, duration, created_at
FROM eu_subscriptions
ANTI JOIN (FROM eu_boxes WHERE lower(shipping_status) IN ('shipping', 'shipped')) USING (market, subscription_id)
WHERE market IN ('es', 'uk')
