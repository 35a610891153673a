WITH takes AS (
    SELECT DISTINCT order_detail_id AS line_id, box_id, min(box_id) OVER (PARTITION BY order_detail_id) AS first_box
    FROM fr_line_boxes
    WHERE order_detail_id IS NOT NULL AND box_id IS NOT NULL AND sub_payment_status_id != 7
), successors AS (
    SELECT box_id, lead(box_id) OVER (ORDER BY box_id) AS next_box FROM takes GROUP BY box_id
), took_previous AS (
    SELECT line_id, next_box AS box_id, true AS was_there
    FROM takes
    JOIN successors USING (box_id)
    WHERE next_box IS NOT NULL
)
SELECT box_id, count(first_box) AS takers, count(*) FILTER (first_box = box_id) AS new_lines,
       count(first_box) FILTER (was_there) AS kept_lines,
       count(*) FILTER (first_box < box_id AND was_there IS NULL) AS returned_lines,
       count(*) FILTER (first_box IS NULL) AS lost_lines
FROM takes
FULL JOIN took_previous USING (line_id, box_id)
GROUP BY ALL
