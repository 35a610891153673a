-- Owned subscriptions of a ranked type, numbered within their profile.
SELECT s.*, row_number() OVER (
    PARTITION BY profile_id ORDER BY priority NULLS FIRST, boxes_remaining NULLS FIRST, id
) AS place
FROM $us_owned_subscriptions s
JOIN $type_priorities USING (subscription_type)
