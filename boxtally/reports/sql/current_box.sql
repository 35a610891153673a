SELECT o.box_id, is_current, stock,
       count(*) FILTER (b.shipping_status_id IN (1, 2) AND b.sub_payment_status_id != 7) AS to_send,
       greatest(to_send - stock, 0) AS shortfall
FROM $fr_open_boxes o
LEFT JOIN fr_line_boxes b USING (box_id)
GROUP BY o.box_id, is_current, stock
