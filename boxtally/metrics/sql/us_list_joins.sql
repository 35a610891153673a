-- Dated sign-ups to the tracked waitlists, once per segment of the waitlist.
SELECT w.segment, i.waitlist_id, lower(i.email) AS email, i.created_at, i.loaded_at,
       CAST(i.created_at - INTERVAL 5 HOUR AS DATE) AS business_day
FROM us_invitations i
JOIN (
    SELECT DISTINCT waitlist_id, CASE subscription_vertical_id WHEN 1 THEN 'women' WHEN 2 THEN 'men' END AS segment
    FROM shop_lookups
    WHERE kind = 'waitlist' AND waitlist_id IN (11, 16)
) w USING (waitlist_id)
WHERE w.segment IS NOT NULL AND i.email IS NOT NULL AND i.created_at IS NOT NULL
