-- customer_segment_gender
-- uses: _star
SELECT c.customer_segment, c.gender, GROUPING(c.customer_segment, c.gender) <> 0 AS is_total,
    count(DISTINCT l.customer_sk) AS customers, CAST(sum(l.net_sales) AS DECIMAL(38,2)) AS net_revenue,
    CAST(sum(l.profit) AS DECIMAL(38,2)) AS gross_profit
FROM lines l JOIN d_customer c USING (customer_sk) WHERE c.city = 'Delhi'
GROUP BY GROUPING SETS ((c.customer_segment, c.gender), ())
