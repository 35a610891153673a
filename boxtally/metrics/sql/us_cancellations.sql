-- The cancellations that count, of owned subscriptions.
SELECT s.segment, s.profile_id, a.subscription_id, a.created_at, a.loaded_at
FROM subscription_actions a
JOIN $us_owned_subscriptions s ON s.id = a.subscription_id
WHERE a.market = 'us' AND a.cancellation_reason != 209
