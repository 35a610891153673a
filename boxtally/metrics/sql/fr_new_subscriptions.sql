-- Subscription lines of customers' valid orders. The metric is null for an offer that is not counted.
SELECT l.quantity, o.created_at,
       CASE WHEN l.gift_card_id != 0 AND l.quantity IN (1, 3, 6, 12) THEN 'new_gift'
            WHEN l.gift_card_id = 0 AND l.quantity IN (1, 3, 6, 12, -1, -12) THEN 'new_self'
       END AS metric
FROM fr_lines l
JOIN $fr_valid_orders o USING (order_id)
WHERE lower(l.line_type) = 'sub' AND o.customer_id != 1
