WITH firsts AS (
    SELECT id
    FROM $us_candidates
    QUALIFY place = CASE subscription_type
        WHEN 3 THEN min(place) FILTER (subscription_type = 3 AND billing_status = 1) OVER (PARTITION BY profile_id)
        WHEN 4 THEN min(place) FILTER (subscription_type = 4 AND gift_status IN (2, 5)) OVER (PARTITION BY profile_id)
        ELSE 1
    END
)
SELECT id AS subscription_id,
       coalesce(subscription_type = 4, false) AS is_gift,
       coalesce(subscription_type = 3 AND billing_status = 1, false) AS is_billed,
       coalesce(subscription_type = 4 AND gift_status IN (2, 5), false) AS is_running_gift,
       IF(subscription_type NOT IN (3, 4), status IS NOT DISTINCT FROM 1, status IS DISTINCT FROM 0) AS is_switched_on,
       id IN (SELECT id FROM $us_owned_subscriptions) AS has_profile,
       id IN (SELECT id FROM $us_owned_subscriptions WHERE segment IS NOT NULL) AS has_segment,
       coalesce(subscription_type IN (SELECT subscription_type FROM $type_priorities), false) AS has_priority,
       id IN (FROM firsts) AS ranks_first,
       id IN (SELECT id FROM $us_live_subscriptions WHERE segment IS NOT NULL) AS is_live
FROM us_subscriptions
