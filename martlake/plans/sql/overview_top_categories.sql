-- overview_top_categories
-- uses: _star
SELECT category, gross_revenue FROM (
    SELECT pc.category_name_english AS category, CAST(sum(d.gross_sales) AS DECIMAL(38,2)) AS gross_revenue,
           rank() OVER (ORDER BY sum(d.gross_sales) DESC) AS r
    FROM dated d LEFT JOIN prod_cat pc USING (product_sk) WHERE d.year <= 2025 GROUP BY 1) WHERE r <= 5
