-- slicer_domains
-- uses: _star
SELECT DISTINCT 'customer_city' AS slicer, CAST(NULL AS VARCHAR) AS bound, city AS value FROM d_customer
UNION ALL SELECT DISTINCT 'customer_segment', CAST(NULL AS VARCHAR), customer_segment FROM d_customer
UNION ALL SELECT DISTINCT 'supplier', CAST(NULL AS VARCHAR), supplier FROM d_product
UNION ALL SELECT DISTINCT 'category', CAST(NULL AS VARCHAR), product_category_name_english FROM category_translation
UNION ALL SELECT 'year', 'min', CAST(min(year) AS VARCHAR) FROM d_date
UNION ALL SELECT 'year', 'max', CAST(max(year) AS VARCHAR) FROM d_date
UNION ALL SELECT 'date', 'min', strftime(min(full_date), '%Y-%m-%d') FROM d_date
UNION ALL SELECT 'date', 'max', strftime(max(full_date), '%Y-%m-%d') FROM d_date
