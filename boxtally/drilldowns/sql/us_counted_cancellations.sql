SELECT segment, profile_id, subscription_id, created_at
FROM $us_cancellations
WHERE segment IS NOT NULL AND created_at IS NOT NULL
