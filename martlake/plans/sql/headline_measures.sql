-- headline_measures
-- uses: _star
SELECT CAST(sum(gross_sales) AS DECIMAL(38,2)) AS gross_revenue, CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_revenue,
    count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_units,
    CAST(sum(profit) AS DECIMAL(38,2)) AS gross_profit,
    CASE WHEN count(DISTINCT order_id) > 0 THEN CAST(sum(net_sales) AS DOUBLE) / count(DISTINCT order_id) ELSE 0 END AS average_order_value,
    CASE WHEN sum(net_sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(net_sales) AS DOUBLE) ELSE 0 END AS profit_margin,
    CASE WHEN sum(quantity) > 0 THEN CAST(sum(net_sales) AS DOUBLE) / sum(quantity) END AS average_selling_price,
    count(DISTINCT customer_sk) + max(CASE WHEN customer_sk IS NULL THEN 1 ELSE 0 END) AS customers,
    CASE WHEN count(DISTINCT order_id) > 0 THEN (SELECT count(*) FROM lines WHERE order_status = 'canceled') / count(DISTINCT order_id) END AS return_rate,
    (SELECT count(*) FROM (
        SELECT c.customer_unique_id FROM lines l LEFT JOIN d_customer c USING (customer_sk)
        GROUP BY c.customer_unique_id HAVING count(DISTINCT l.order_id) > 1)) AS repeat_customers,
    CASE WHEN count(DISTINCT customer_sk) + max(CASE WHEN customer_sk IS NULL THEN 1 ELSE 0 END) > 0
         THEN count(DISTINCT order_id) / (count(DISTINCT customer_sk) + max(CASE WHEN customer_sk IS NULL THEN 1 ELSE 0 END)) ELSE 0 END
         AS purchase_frequency
FROM lines
