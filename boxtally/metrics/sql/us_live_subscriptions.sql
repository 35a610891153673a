SELECT *
FROM $us_candidates
QUALIFY CASE subscription_type
    WHEN 3 THEN status IS DISTINCT FROM 0
        AND place = min(place) FILTER (subscription_type = 3 AND billing_status = 1) OVER (PARTITION BY profile_id)
    WHEN 4 THEN status IS DISTINCT FROM 0
        AND place = min(place) FILTER (subscription_type = 4 AND gift_status IN (2, 5)) OVER (PARTITION BY profile_id)
    ELSE status = 1 AND place = 1
END
