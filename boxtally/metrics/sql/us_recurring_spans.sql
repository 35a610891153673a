-- Dated recurring subscriptions with their first cancellation since they began.
SELECT s.id, s.segment, s.customer_id, s.created_at AS started_at,
       min(c.created_at) FILTER (c.created_at >= s.created_at) AS ended_at
FROM $us_owned_subscriptions s
LEFT JOIN $us_cancellations c ON c.subscription_id = s.id
WHERE s.subscription_type = 3 AND s.created_at IS NOT NULL
GROUP BY ALL
