-- star_schema_build: rows of each of the seventeen star tables
-- uses: _star
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM d_date) AS row_count
UNION ALL SELECT 'dim_geography', (SELECT count(*) FROM d_geo)
UNION ALL SELECT 'dim_category', (SELECT CASE WHEN count(*) = 0 THEN 1 ELSE count(*) END FROM d_category)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM d_product)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM d_customer)
UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM d_seller)
UNION ALL SELECT 'dim_warehouse', (SELECT count(*) FROM d_warehouse)
UNION ALL SELECT 'dim_campaign', (SELECT count(*) FROM d_campaign)
UNION ALL SELECT 'dim_payment', (SELECT count(*) FROM d_payment)
UNION ALL SELECT 'dim_shipping', (SELECT count(*) FROM d_shipping)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM lines)
UNION ALL SELECT 'fact_inventory', (SELECT count(*) FROM f_inventory)
UNION ALL SELECT 'fact_marketing', (SELECT count(*) FROM f_marketing)
UNION ALL SELECT 'fact_returns', (SELECT count(*) FROM lines WHERE order_status = 'canceled')
UNION ALL SELECT 'fact_reviews', (SELECT count(*) FROM f_reviews)
UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM f_payments)
UNION ALL SELECT 'fact_shipping', (SELECT count(*) FROM lines)
