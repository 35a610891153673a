SELECT market, edition, count(*) AS boxes,
       count(*) FILTER (edition != CAST(strftime(box_month, '%Y%m') AS INTEGER)) AS misdated
FROM (
    SELECT *, CASE WHEN right(box_sku, 7) SIMILAR TO '-[0-9]{6}' THEN CAST(right(box_sku, 6) AS INTEGER) END AS edition
    FROM eu_boxes
)
GROUP BY ALL
