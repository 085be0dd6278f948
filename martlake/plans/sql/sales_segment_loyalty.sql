-- sales_segment_loyalty
-- uses: _star
SELECT c.customer_segment, c.loyalty_tier,
    GROUPING(c.customer_segment, c.loyalty_tier) <> 0 AS is_total,
    CAST(sum(d.quantity) AS BIGINT) AS total_units, count(DISTINCT d.order_id) AS total_orders,
    CAST(sum(d.net_sales) AS DECIMAL(38,2)) AS net_revenue, CAST(sum(d.profit) AS DECIMAL(38,2)) AS gross_profit
FROM dated d LEFT JOIN d_customer c USING (customer_sk)
WHERE d.full_date >= DATE '2022-12-20' AND d.full_date < DATE '2027-03-07'
GROUP BY GROUPING SETS ((c.customer_segment, c.loyalty_tier), ())
