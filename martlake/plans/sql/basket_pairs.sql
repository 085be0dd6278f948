WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items JOIN shop_orders USING (order_id)),
single AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b USING (order_id) WHERE a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b
