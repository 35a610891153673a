-- Spanish and UK subscriptions that pass a box test, and whether a suspension overrides it.
WITH boxes AS (
    SELECT s.market, s.subscription_id, s.duration, s.recurring_profile_id, lower(b.box_sku) AS sku,
           lower(b.payment_status) AS payment,
           coalesce(lower(b.shipping_status) IN ('shipping', 'shipped'), false) AS sent
    FROM eu_subscriptions s
    JOIN eu_boxes b USING (market, subscription_id)
    WHERE s.market IN ('es', 'uk')
), suspended AS (
    SELECT market, subject_id FROM $european_scores GROUP BY ALL HAVING sum(score) < 0
)
SELECT b.market, subscription_id, duration,
       IF(bool_or(lower(c.config_path) = 'box/current_sku'), 'recurring_current', 'recurring_next') AS cohort,
       CAST(0 AS BIGINT) AS boxes, bool_or(x.subject_id IS NOT NULL) AS is_suspended
FROM boxes b
JOIN shop_lookups c ON c.kind = 'config' AND c.market = b.market AND lower(c.config_value) = b.sku
LEFT JOIN suspended x ON x.market = b.market AND x.subject_id = b.recurring_profile_id
WHERE duration < 0
  AND payment IN ('paid_at', 'paid_at_time_of_order')
  AND lower(c.config_path) IN ('box/current_sku', 'box/next_debit_sku')
GROUP BY b.market, subscription_id, duration
UNION ALL
SELECT market, subscription_id, duration, IF(sent, 'fixed_in_progress', 'fixed_not_started'), count(*), false
FROM (FROM boxes QUALIFY sent = bool_or(sent) OVER (PARTITION BY market, subscription_id))
WHERE payment LIKE 'paid%'
GROUP BY market, subscription_id, duration, sent
HAVING count(*) < duration
