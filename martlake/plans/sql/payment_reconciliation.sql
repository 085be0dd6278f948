-- uses: _star
, costs AS (SELECT order_id, count(*) AS n, 20 * sum(price + freight_value) AS charged FROM items GROUP BY order_id),
paid AS (SELECT order_id, count(*) AS n, 20 * sum(payment_value) AS paid FROM pays GROUP BY order_id)
SELECT order_id, o.order_status, coalesce(c.n, 0) AS line_count, coalesce(p.n, 0) AS payment_count,
       coalesce(charged, 0) AS charged, coalesce(paid, 0) AS paid, coalesce(paid, 0) - coalesce(charged, 0) AS difference
FROM shop_orders o FULL JOIN costs c USING (order_id) FULL JOIN paid p USING (order_id)
