SELECT profile_id, vertical_id, arg_min(id, place) AS subscription_id,
       arg_min(subscription_type, place) AS subscription_type, count(*) AS eligible
FROM $us_candidates
WHERE id IN (SELECT subscription_id FROM $us_eligibility WHERE verdict IN ('eligible', 'no_segment'))
GROUP BY profile_id, vertical_id
