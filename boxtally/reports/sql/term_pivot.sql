SELECT strftime(created_at, '%Y-%-m') AS month_label,
       count(*) FILTER (metric = 'new_gift' AND quantity = 1) AS gift_1,
       count(*) FILTER (metric = 'new_gift' AND quantity = 3) AS gift_3,
       count(*) FILTER (metric = 'new_gift' AND quantity = 6) AS gift_6,
       count(*) FILTER (metric = 'new_gift' AND quantity = 12) AS gift_12,
       count(*) FILTER (metric = 'new_self' AND quantity = 1) AS self_1,
       count(*) FILTER (metric = 'new_self' AND quantity = 3) AS self_3,
       count(*) FILTER (metric = 'new_self' AND quantity = 6) AS self_6,
       count(*) FILTER (metric = 'new_self' AND quantity = 12) AS self_12,
       count(*) FILTER (metric = 'new_self' AND quantity = -1) AS recurring_month,
       count(*) FILTER (metric = 'new_self' AND quantity = -12) AS recurring_year,
       count(*) FILTER (metric = 'new_gift') AS new_gift,
       count(*) FILTER (metric = 'new_self') AS new_self
FROM $fr_new_subscriptions
WHERE created_at IS NOT NULL
GROUP BY ALL
