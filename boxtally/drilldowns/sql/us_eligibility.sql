SELECT subscription_id,
       CASE WHEN subscription_type IS NULL THEN 'no_type'
            WHEN NOT has_profile THEN 'no_profile'
            WHEN NOT has_priority THEN 'no_priority'
            WHEN NOT is_switched_on THEN 'switched_off'
            WHEN subscription_type = 3 AND NOT is_billed THEN 'not_billed'
            WHEN subscription_type = 4 AND NOT is_running_gift THEN 'gift_not_running'
            WHEN NOT has_segment THEN 'no_segment'
            ELSE 'eligible'
       END AS verdict
FROM $us_subscription_flags
JOIN us_subscriptions ON id = subscription_id
