WITH sent AS (
    SELECT market, subscription_id
    FROM eu_boxes
    WHERE market IN ('es', 'uk') AND lower(payment_status) LIKE 'paid%'
        AND lower(shipping_status) IN ('shipping', 'shipped')
    UNION ALL
    SELECT 'fr', order_detail_id FROM fr_line_boxes WHERE shipping_status_id IN (4, 5)
), owed AS (
    SELECT live.market, live.subscription_id, term, CAST(term - count(sent.market) AS INTEGER) AS boxes_left
    FROM $cohort_union live
    LEFT JOIN sent USING (market, subscription_id)
    WHERE term > 0
    GROUP BY live.market, live.subscription_id, term
)
SELECT market, term, boxes_left, count(*) AS subscriptions, CAST(sum(boxes_left) AS BIGINT) AS boxes_owed
FROM owed
GROUP BY ALL
