-- product_pricing
-- uses: _star
SELECT p.product_id, CAST(coalesce(m.med, 2200.00) AS DECIMAL(16,3)) AS median_price, coalesce(m.n, 0) AS sold_lines,
    CAST(round_even(CAST(coalesce(m.med, 2200.00) AS DECIMAL(16,3)) * 1.35, 0) AS DECIMAL(10,2)) AS mrp,
    CAST(round_even(CAST(coalesce(m.med, 2200.00) AS DECIMAL(16,3)) * 0.45, 2) AS DECIMAL(10,2)) AS cost_price
FROM products p LEFT JOIN (
    SELECT product_id, CAST(quantile_cont(CAST(price AS DOUBLE), 0.5) AS DECIMAL(16,3)) AS med, count(*) AS n FROM items GROUP BY 1) m USING (product_id)
