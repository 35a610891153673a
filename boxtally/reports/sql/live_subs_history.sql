-- The tables are rebuilt for every day, and each day is counted by itself.
WITH days AS (
    SELECT unnest(generate_series(min(changed_at)::DATE - 1, DATE '2024-01-15', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT changed_at FROM us_subscription_changes UNION ALL SELECT changed_at FROM box_changes)
), subscriptions AS (
    FROM us_subscription_changes JOIN days ON changed_at < day + INTERVAL 29 HOUR
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY version DESC) = 1 AND NOT is_deleted
), boxes AS (
    FROM box_changes JOIN days ON changed_at < day + 1
    QUALIFY row_number() OVER (PARTITION BY day, row_id ORDER BY version DESC) = 1 AND NOT is_deleted
), lines AS (
    FROM fr_line_changes JOIN days ON changed_at < day + 1
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY version DESC) = 1 AND NOT is_deleted
), lookups AS (
    FROM shop_lookup_changes JOIN days ON changed_at < day + 1
    QUALIFY row_number() OVER (PARTITION BY day, row_id ORDER BY version DESC) = 1 AND NOT is_deleted
), configs AS (
    SELECT day, market, lower(config_value) AS sku
    FROM lookups
    WHERE kind = 'config' AND lower(config_path) IN ('box/current_sku', 'box/next_debit_sku')
    QUALIFY row_id = max(row_id) OVER (PARTITION BY day, market, lower(config_path))
), suspended AS (
    SELECT day, market, subject_id AS recurring_profile_id
    FROM $european_scores JOIN days ON loaded_at < day + 1
    GROUP BY ALL
    HAVING sum(score) < 0
), us AS (
    SELECT s.*, p.id AS profile_id, subscription_vertical_id, row_number() OVER (
        PARTITION BY day, p.id ORDER BY priority NULLS FIRST, boxes_remaining NULLS FIRST, s.id
    ) AS place
    FROM subscriptions s
    JOIN us_profiles p ON p.id = customer_subscription_profile_id AND subscription_vertical_id IN (1, 2)
    JOIN $type_priorities USING (subscription_type)
), eu AS (
    SELECT day, market, subscription_id, duration, recurring_profile_id, lower(box_sku) AS sku,
           lower(payment_status) AS payment, coalesce(lower(shipping_status) IN ('shipping', 'shipped'), false) AS sent
    FROM eu_subscriptions JOIN boxes USING (market, subscription_id)
    WHERE market IN ('es', 'uk') AND loaded_at < day + 1
), fr AS (
    SELECT l.day, l.id, quantity, lower(sub_active) = 'yes' AS active, box_id, sub_payment_status_id != 7 AS taken,
           CASE WHEN shipping_status_id IN (4, 5) THEN 1
                WHEN shipping_status_id IN (1, 2) AND active THEN 2
           END AS stage
    FROM lines l JOIN boxes b ON b.day = l.day AND b.market = 'fr' AND order_detail_id = l.id
    WHERE order_id IN (SELECT order_id FROM $fr_valid_orders)
), current_boxes AS (
    SELECT day, min(box_id) AS box_id
    FROM lookups
    WHERE kind = 'box' AND stock > 0 AND shipping_status_id < 3
    GROUP BY day
), live AS (
    SELECT 'us' AS market, IF(subscription_vertical_id = 1, 'women', 'men') AS segment, day
    FROM us
    WINDOW profile AS (PARTITION BY day, profile_id)
    QUALIFY CASE subscription_type
        WHEN 3 THEN status IS DISTINCT FROM 0
            AND place = min(place) FILTER (subscription_type = 3 AND billing_status = 1) OVER profile
        WHEN 4 THEN status IS DISTINCT FROM 0
            AND place = min(place) FILTER (subscription_type = 4 AND gift_status IN (2, 5)) OVER profile
        ELSE status = 1 AND place = 1
    END
    UNION ALL
    SELECT market, 'women', day
    FROM eu JOIN configs USING (day, market, sku) ANTI JOIN suspended USING (day, market, recurring_profile_id)
    WHERE duration < 0 AND payment IN ('paid_at', 'paid_at_time_of_order')
    GROUP BY market, day, subscription_id
    UNION ALL
    SELECT market, 'women', day
    FROM (FROM eu QUALIFY sent = bool_or(sent) OVER (PARTITION BY day, market, subscription_id))
    WHERE payment LIKE 'paid%'
    GROUP BY market, day, subscription_id, duration
    HAVING count(*) < duration
    UNION ALL
    SELECT 'fr', 'women', day
    FROM fr JOIN current_boxes USING (day, box_id)
    WHERE quantity < 0 AND active AND taken
    GROUP BY day, id
    UNION ALL
    SELECT 'fr', 'women', day
    FROM (FROM fr QUALIFY stage = min(stage) OVER (PARTITION BY day, id))
    GROUP BY day, id, quantity
    HAVING count(*) < quantity
), counted AS (
    SELECT market, segment, day, count(*) AS value FROM live GROUP BY ALL
)
SELECT market, segment, day AS business_day, coalesce(value, 0) AS value
FROM (SELECT market, segment, min(day) AS first_day FROM counted GROUP BY ALL)
JOIN days ON day >= first_day
LEFT JOIN counted USING (market, segment, day)
