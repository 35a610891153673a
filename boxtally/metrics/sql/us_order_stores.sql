-- US orders that went through, with the stores of their paid goods.
SELECT o.entity_id AS order_id, o.customer_id, o.created_at,
       list_sort(list(DISTINCT i.store_id)) AS stores,
       CASE stores WHEN [1] THEN 'women' WHEN [4] THEN 'men' WHEN [1, 4] THEN 'mixed' END AS segment,
       count(*) AS item_rows, sum(i.price) AS revenue
FROM $sold_items i
JOIN shop_orders o ON o.market = i.market AND o.entity_id = i.order_id
WHERE i.market = 'us' AND i.store_id IS NOT NULL
GROUP BY o.entity_id, o.customer_id, o.created_at
