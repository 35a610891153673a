-- US subscriptions whose profile exists, with that profile's columns.
SELECT s.*, p.id AS profile_id, p.customer_id, p.email, p.subscription_vertical_id AS vertical_id,
       CASE p.subscription_vertical_id WHEN 1 THEN 'women' WHEN 2 THEN 'men' END AS segment
FROM us_subscriptions s
JOIN us_profiles p ON p.id = s.customer_subscription_profile_id
