-- product_category_bridge
-- uses: _star
SELECT p.product_id, p.product_category_name AS category_name, t.product_category_name_english AS category_name_english
FROM products p LEFT JOIN category_translation t USING (product_category_name)
