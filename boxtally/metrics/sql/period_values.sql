-- Every series counted afresh for each row of periods(period, starts, ends, loaded_before), which the
-- surrounding statement supplies in business time.
WITH counted AS (
    SELECT 'us' AS market, segment, IF(subscription_type = 4, 'new_gift', 'new_self') AS metric, period,
           count(*) AS value
    FROM $us_owned_subscriptions
    JOIN periods ON created_at - INTERVAL 5 HOUR >= starts AND created_at - INTERVAL 5 HOUR < ends
    WHERE is_active = 1 AND subscription_type IN (3, 4)
    GROUP BY ALL
    UNION ALL
    SELECT market, 'women', metric, period, count(*) FILTER (loaded_at < loaded_before)
    FROM $eu_card_pairs
    JOIN periods ON created_at >= starts AND created_at < ends
    GROUP BY ALL
    UNION ALL
    SELECT 'fr', 'women', metric, period, count(*)
    FROM $fr_new_subscriptions
    JOIN periods ON created_at >= starts AND created_at < ends
    GROUP BY ALL
    UNION ALL
    SELECT market, segment, 'orders', period, count(*)
    FROM $counted_orders
    JOIN periods ON business_time >= starts AND business_time < ends
    GROUP BY ALL
    UNION ALL
    SELECT 'us', segment, 'cancels', period,
           count(DISTINCT subscription_id) FILTER (loaded_at - INTERVAL 5 HOUR < loaded_before)
    FROM $us_cancellations
    JOIN periods ON created_at - INTERVAL 5 HOUR >= starts AND created_at - INTERVAL 5 HOUR < ends
    GROUP BY ALL
    UNION ALL
    SELECT 'us', segment, 'list_joins', period,
           count(DISTINCT email) FILTER (loaded_at - INTERVAL 5 HOUR < loaded_before)
    FROM $us_list_joins
    JOIN periods ON created_at - INTERVAL 5 HOUR >= starts AND created_at - INTERVAL 5 HOUR < ends
    GROUP BY ALL
    UNION ALL
    SELECT market, 'women', 'cancels', period, count(*)
    FROM (
        SELECT market, period, subject_id
        FROM $european_scores
        JOIN periods ON created_at >= starts AND created_at < ends
        GROUP BY ALL
        HAVING sum(score) FILTER (loaded_at < loaded_before) < 0
    )
    GROUP BY ALL
), zeros AS (
    SELECT *, unnest((SELECT list(period) FROM periods)) AS period, 0 AS value FROM $board_series
)
SELECT market, segment, metric, period, coalesce(counted.value, zeros.value) AS value
FROM zeros
LEFT JOIN counted USING (market, segment, metric, period)
