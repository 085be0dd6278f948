-- units_sold
-- uses: _star
SELECT p.product_id, count(i.product_id) AS units_sold
FROM products p LEFT JOIN items i USING (product_id) GROUP BY p.product_id
