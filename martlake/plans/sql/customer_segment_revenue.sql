-- customer_segment_revenue
-- uses: _star
SELECT c.customer_segment, CAST(sum(l.net_sales) AS DECIMAL(38,2)) AS net_revenue
FROM lines l JOIN d_customer c USING (customer_sk) WHERE c.city = 'Delhi' GROUP BY 1
