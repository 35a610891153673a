WITH marked AS (
    SELECT segment, subscription_type = 4 AS is_gift,
           id IN (SELECT id FROM $us_live_subscriptions) AS counted,
           id IN (SELECT subscription_id FROM $best_per_profile) AS picked
    FROM $us_owned_subscriptions
)
SELECT segment, is_gift, count(*) FILTER (counted) AS published, count(*) FILTER (picked) AS per_profile,
       count(*) FILTER (counted AND NOT picked) AS only_published,
       count(*) FILTER (picked AND NOT counted) AS only_per_profile
FROM (VALUES ('women', false), ('women', true), ('men', false), ('men', true)) AS cells(segment, is_gift)
LEFT JOIN marked USING (segment, is_gift)
GROUP BY ALL
