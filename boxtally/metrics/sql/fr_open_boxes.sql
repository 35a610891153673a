SELECT box_id, max(stock) AS stock, box_id = min(box_id) OVER () AS is_current
FROM shop_lookups
WHERE kind = 'box' AND box_id IS NOT NULL AND stock > 0 AND shipping_status_id < 3
GROUP BY box_id
