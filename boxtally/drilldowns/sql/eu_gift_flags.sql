SELECT market, subscription_id, bool_or(metric = 'new_gift') AS is_gift,
       count(*) FILTER (metric = 'new_gift') AS new_gift, count(*) FILTER (metric = 'new_self') AS new_self
FROM $eu_card_pairs
GROUP BY ALL
