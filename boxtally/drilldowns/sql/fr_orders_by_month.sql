SELECT strftime(created_at, '%Y-%-m') AS month_label, count(*) AS order_count
FROM $fr_valid_orders
WHERE created_at IS NOT NULL
GROUP BY ALL
