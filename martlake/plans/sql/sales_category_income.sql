-- sales_category_income
-- uses: _star
SELECT pc.category_name_english AS category, c.income_segment, CAST(sum(d.quantity) AS BIGINT) AS total_units
FROM dated d LEFT JOIN prod_cat pc USING (product_sk) LEFT JOIN d_customer c USING (customer_sk)
WHERE d.full_date >= DATE '2022-12-20' AND d.full_date < DATE '2027-03-07'
  AND EXISTS (
    SELECT 1 FROM (
        SELECT pc2.category_name_english AS n, rank() OVER (ORDER BY sum(d2.gross_sales) DESC) AS r
        FROM dated d2 LEFT JOIN prod_cat pc2 USING (product_sk)
        WHERE d2.full_date >= DATE '2022-12-20' AND d2.full_date < DATE '2027-03-07' GROUP BY 1) t WHERE t.r <= 10 AND t.n IS NOT DISTINCT FROM pc.category_name_english)
GROUP BY 1, 2
