-- category_margin_trend
-- uses: _star
SELECT d.year, d.month, pc.category_name_english AS category,
    CAST(sum(d.net_sales) AS DECIMAL(38,2)) AS net_revenue, CAST(sum(d.profit) AS DECIMAL(38,2)) AS gross_profit,
    CASE WHEN sum(d.net_sales) <> 0 THEN CAST(sum(d.profit) AS DOUBLE) / CAST(sum(d.net_sales) AS DOUBLE) END AS margin
FROM dated d LEFT JOIN prod_cat pc USING (product_sk)
GROUP BY 1, 2, 3
