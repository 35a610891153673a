WITH held AS (
    SELECT market, order_id, sku, count(*) OVER (PARTITION BY market, sku) AS orders_holding
    FROM (SELECT DISTINCT market, order_id, sku FROM $sold_items)
), pairs AS (
    SELECT market, mine.sku, theirs.sku AS partner_sku, mine.orders_holding, count(*) AS orders_together
    FROM held mine
    JOIN held theirs USING (market, order_id)
    WHERE mine.sku != theirs.sku
    GROUP BY ALL
)
SELECT market, sku,
       CAST(row_number() OVER (PARTITION BY market, sku ORDER BY orders_together DESC, partner_sku) AS INTEGER)
           AS place,
       partner_sku, orders_together, orders_together / orders_holding AS confidence
FROM pairs
QUALIFY place <= 3
