-- customer_kpis
-- uses: _star
SELECT count(DISTINCT l.customer_sk) AS customers,
    CASE WHEN count(DISTINCT l.order_id) > 0 THEN CAST(sum(l.net_sales) AS DOUBLE) / count(DISTINCT l.order_id) ELSE 0 END AS average_order_value,
    CAST(sum(l.profit) AS DECIMAL(38,2)) AS gross_profit, count(DISTINCT l.order_id) AS total_orders
FROM lines l JOIN d_customer c USING (customer_sk) WHERE c.city = 'Delhi'
