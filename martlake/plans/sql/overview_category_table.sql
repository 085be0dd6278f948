-- overview_category_table
-- uses: _star
SELECT pc.category_name_english AS category, GROUPING(pc.category_name_english) = 1 AS is_total,
    CAST(sum(d.net_sales) AS DECIMAL(38,2)) AS net_revenue, CAST(sum(d.profit) AS DECIMAL(38,2)) AS gross_profit,
    count(DISTINCT d.order_id) AS total_orders, CAST(sum(d.quantity) AS BIGINT) AS total_units,
    CAST(sum(d.net_sales) FILTER (WHERE d.year = 2025) AS DECIMAL(38,2)) AS ytd_revenue
FROM dated d LEFT JOIN prod_cat pc USING (product_sk) WHERE d.year <= 2025
GROUP BY GROUPING SETS ((pc.category_name_english), ())
