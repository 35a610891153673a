WITH joiners AS (
    SELECT segment, email, min(created_at) AS joined_at FROM $us_list_joins WHERE email != '' GROUP BY ALL
), starts AS (
    SELECT segment, lower(email) AS email, created_at FROM $us_owned_subscriptions WHERE subscription_type IN (3, 4)
)
SELECT segment, email, joined_at,
       coalesce(bool_or(created_at >= joined_at AND created_at < joined_at + INTERVAL 720 HOUR), false) AS converted
FROM joiners
LEFT JOIN starts USING (segment, email)
GROUP BY ALL
