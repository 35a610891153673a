SELECT box_id, count(*) FILTER (sub_payment_status_id != 7) AS taken,
       count(*) FILTER (shipping_status_id IN (4, 5)) AS sent
FROM (SELECT DISTINCT box_id FROM shop_lookups WHERE kind = 'box' AND box_id IS NOT NULL)
LEFT JOIN fr_line_boxes USING (box_id)
GROUP BY ALL
