SELECT *, min(paid_month) OVER (PARTITION BY market, subscription_id) AS cohort_month,
       CAST(date_diff('month', cohort_month, paid_month) AS INTEGER) AS age
FROM (
    SELECT DISTINCT market, subscription_id, CAST(date_trunc('month', box_month) AS DATE) AS paid_month
    FROM eu_boxes
    WHERE market IN ('es', 'uk') AND subscription_id IS NOT NULL
      AND box_month < DATE '2024-02-01' AND lower(payment_status) LIKE 'paid%'
)
