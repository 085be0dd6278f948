-- uses: _star
, told AS (SELECT DISTINCT order_id, order_item_id, lower(trim(reason)) AS reason, days_to_return FROM return_details)
SELECT p.supplier, t.reason, count(*) AS returned_lines, sum(l.net_sales) AS refund_amount, avg(t.days_to_return) AS mean_days_to_return
FROM lines l JOIN shop_orders o USING (order_id) LEFT JOIN told t USING (order_id, order_item_id)
LEFT JOIN items i USING (order_id, order_item_id) LEFT JOIN products p USING (product_id)
WHERE o.order_status = 'canceled' GROUP BY p.supplier, t.reason
