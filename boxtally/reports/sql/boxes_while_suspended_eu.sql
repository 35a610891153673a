WITH sent AS (
    SELECT market, subscription_id, recurring_profile_id AS subject_id, box_month, count(*) AS boxes
    FROM eu_boxes
    JOIN eu_subscriptions USING (market, subscription_id)
    WHERE market IN ('es', 'uk') AND duration < 0 AND lower(shipping_status) IN ('shipping', 'shipped')
    GROUP BY ALL
)
SELECT market, subscription_id, box_month, CAST(sum(score) AS BIGINT) AS net, boxes
FROM sent
JOIN $european_scores USING (market, subject_id)
WHERE created_at < box_month
GROUP BY ALL
HAVING sum(score) < 0
