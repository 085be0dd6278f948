-- overview_category_units
-- uses: _star
SELECT pc.category_name_english AS category, CAST(sum(d.quantity) AS BIGINT) AS total_units
FROM dated d LEFT JOIN prod_cat pc USING (product_sk)
WHERE d.year <= 2025 AND EXISTS (
    SELECT 1 FROM (
        SELECT pc2.category_name AS n, rank() OVER (ORDER BY sum(d2.quantity) DESC) AS r
        FROM dated d2 LEFT JOIN prod_cat pc2 USING (product_sk) WHERE d2.year <= 2025 GROUP BY 1) t WHERE t.r <= 10 AND t.n IS NOT DISTINCT FROM pc.category_name)
GROUP BY 1
