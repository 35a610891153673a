SELECT id AS subscription_id, profile_id, subscription_type FROM $us_owned_subscriptions WHERE vertical_id = 1
