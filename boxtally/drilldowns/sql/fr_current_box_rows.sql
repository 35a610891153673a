SELECT order_detail_id AS line_id, box_id, coalesce(sub_payment_status_id != 7, false) AS is_taken
FROM fr_line_boxes
JOIN $fr_open_boxes USING (box_id)
WHERE is_current
