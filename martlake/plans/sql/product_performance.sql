-- product_performance
-- uses: _star
SELECT p.sku, p.brand, p.collection, CAST(sum(l.quantity) AS BIGINT) AS total_units_sold,
    CAST(sum(l.net_sales) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(l.profit) AS DECIMAL(38,2)) AS total_profit,
    avg(l.margin) AS avg_margin
FROM lines l JOIN d_product p USING (product_sk) GROUP BY p.sku, p.brand, p.collection
