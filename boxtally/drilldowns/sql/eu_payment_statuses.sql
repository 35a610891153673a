SELECT market, lower(b.payment_status) AS payment_status,
       coalesce(b.payment_status ILIKE 'paid%', false) AS is_paid, count(*) AS boxes
FROM eu_boxes b
GROUP BY ALL
