SELECT waitlist_id, segment, count(*) AS sign_ups, count(DISTINCT lower(email)) AS people
FROM us_invitations
JOIN (
    SELECT DISTINCT waitlist_id, IF(subscription_vertical_id = 1, 'women', 'men') AS segment
    FROM shop_lookups
    WHERE kind = 'waitlist' AND waitlist_id IN (11, 16) AND subscription_vertical_id IN (1, 2)
) USING (waitlist_id)
GROUP BY ALL
