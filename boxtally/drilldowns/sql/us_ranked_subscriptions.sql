SELECT id AS subscription_id, customer_subscription_profile_id AS profile_id, subscription_type, priority,
       boxes_remaining
FROM us_subscriptions
JOIN $type_priorities USING (subscription_type)
