SELECT market, subscription_id, recurring_profile_id AS profile_id,
       (SELECT CAST(sum(score) AS BIGINT)
        FROM $european_scores a
        WHERE a.market = s.market AND a.subject_id = s.recurring_profile_id) AS net
FROM eu_subscriptions s
WHERE market IN ('es', 'uk') AND duration < 0
