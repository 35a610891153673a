WITH boxes AS (
    SELECT l.id AS line_id, l.order_id, l.quantity, lower(l.sub_active) = 'yes' AS active, b.box_id,
           b.sub_payment_status_id != 7 AS taken,
           CASE WHEN b.shipping_status_id IN (4, 5) THEN 'fixed_in_progress'
                WHEN b.shipping_status_id IN (1, 2) AND active THEN 'fixed_not_started'
           END AS stage
    FROM fr_lines l
    JOIN fr_line_boxes b ON b.order_detail_id = l.id
    WHERE l.order_id IN (SELECT order_id FROM $fr_valid_orders)
)
SELECT DISTINCT line_id, order_id, quantity, 'recurring' AS cohort, CAST(NULL AS BIGINT) AS boxes
FROM boxes
JOIN $fr_open_boxes USING (box_id)
WHERE is_current AND quantity < 0 AND active AND taken
UNION ALL
SELECT line_id, order_id, quantity, stage, count(*)
FROM (FROM boxes QUALIFY stage = min(stage) OVER (PARTITION BY line_id))
GROUP BY ALL
HAVING count(*) < quantity
