-- foreign_key_violations: fact rows whose non-null key matches no dimension row
-- uses: _star
SELECT 'fact_sales' AS fact_table, 'date_sk' AS key_column,
    (SELECT count(*) FROM lines x WHERE x.date_sk IS NOT NULL AND x.date_sk NOT IN (SELECT date_sk FROM d_date)) AS violations
UNION ALL
SELECT 'fact_sales' AS fact_table, 'customer_sk' AS key_column,
    (SELECT count(*) FROM lines x WHERE x.customer_sk IS NOT NULL AND x.customer_sk NOT IN (SELECT customer_sk FROM d_customer)) AS violations
UNION ALL
SELECT 'fact_sales' AS fact_table, 'seller_sk' AS key_column,
    (SELECT count(*) FROM lines x WHERE x.seller_sk IS NOT NULL AND x.seller_sk NOT IN (SELECT seller_sk FROM d_seller)) AS violations
UNION ALL
SELECT 'fact_sales' AS fact_table, 'product_sk' AS key_column,
    (SELECT count(*) FROM lines x WHERE x.product_sk IS NOT NULL AND x.product_sk NOT IN (SELECT product_sk FROM d_product)) AS violations
UNION ALL
SELECT 'fact_sales' AS fact_table, 'payment_sk' AS key_column,
    (SELECT count(*) FROM lines x WHERE x.payment_sk IS NOT NULL AND x.payment_sk NOT IN (SELECT payment_sk FROM d_payment)) AS violations
UNION ALL
SELECT 'fact_sales' AS fact_table, 'geography_sk' AS key_column,
    (SELECT count(*) FROM lines x WHERE x.geography_sk IS NOT NULL AND x.geography_sk NOT IN (SELECT geography_sk FROM d_geo)) AS violations
UNION ALL
SELECT 'fact_inventory' AS fact_table, 'date_sk' AS key_column,
    (SELECT count(*) FROM f_inventory x WHERE x.date_sk IS NOT NULL AND x.date_sk NOT IN (SELECT date_sk FROM d_date)) AS violations
UNION ALL
SELECT 'fact_inventory' AS fact_table, 'warehouse_sk' AS key_column,
    (SELECT count(*) FROM f_inventory x WHERE x.warehouse_sk IS NOT NULL AND x.warehouse_sk NOT IN (SELECT warehouse_sk FROM d_warehouse)) AS violations
UNION ALL
SELECT 'fact_inventory' AS fact_table, 'product_sk' AS key_column,
    (SELECT count(*) FROM f_inventory x WHERE x.product_sk IS NOT NULL AND x.product_sk NOT IN (SELECT product_sk FROM d_product)) AS violations
UNION ALL
SELECT 'fact_marketing' AS fact_table, 'date_sk' AS key_column,
    (SELECT count(*) FROM (SELECT dc.campaign_sk, CAST(strftime(c.start_date, '%Y%m%d') AS INTEGER) AS date_sk FROM camps c JOIN d_campaign dc USING (campaign_id)) x WHERE x.date_sk IS NOT NULL AND x.date_sk NOT IN (SELECT date_sk FROM d_date)) AS violations
UNION ALL
SELECT 'fact_marketing' AS fact_table, 'campaign_sk' AS key_column,
    (SELECT count(*) FROM (SELECT dc.campaign_sk, CAST(strftime(c.start_date, '%Y%m%d') AS INTEGER) AS date_sk FROM camps c JOIN d_campaign dc USING (campaign_id)) x WHERE x.campaign_sk IS NOT NULL AND x.campaign_sk NOT IN (SELECT campaign_sk FROM d_campaign)) AS violations
UNION ALL
SELECT 'fact_returns' AS fact_table, 'date_sk' AS key_column,
    (SELECT count(*) FROM (SELECT * FROM lines WHERE order_status = 'canceled') x WHERE x.date_sk IS NOT NULL AND x.date_sk NOT IN (SELECT date_sk FROM d_date)) AS violations
UNION ALL
SELECT 'fact_returns' AS fact_table, 'customer_sk' AS key_column,
    (SELECT count(*) FROM (SELECT * FROM lines WHERE order_status = 'canceled') x WHERE x.customer_sk IS NOT NULL AND x.customer_sk NOT IN (SELECT customer_sk FROM d_customer)) AS violations
UNION ALL
SELECT 'fact_returns' AS fact_table, 'product_sk' AS key_column,
    (SELECT count(*) FROM (SELECT * FROM lines WHERE order_status = 'canceled') x WHERE x.product_sk IS NOT NULL AND x.product_sk NOT IN (SELECT product_sk FROM d_product)) AS violations
UNION ALL
SELECT 'fact_reviews' AS fact_table, 'date_sk' AS key_column,
    (SELECT count(*) FROM (SELECT coalesce(CAST(strftime(o.purchase, '%Y%m%d') AS INTEGER), -1) AS date_sk, dc.customer_sk, dp.product_sk
      FROM (SELECT DISTINCT * FROM order_reviews) r JOIN orders_s o USING (order_id)
      LEFT JOIN (SELECT order_id, arg_min(product_id, order_item_id) AS fp FROM items GROUP BY 1) f USING (order_id)
      LEFT JOIN d_product dp ON dp.product_id = f.fp LEFT JOIN d_customer dc ON dc.customer_id = o.customer_id) x WHERE x.date_sk IS NOT NULL AND x.date_sk NOT IN (SELECT date_sk FROM d_date)) AS violations
UNION ALL
SELECT 'fact_reviews' AS fact_table, 'customer_sk' AS key_column,
    (SELECT count(*) FROM (SELECT coalesce(CAST(strftime(o.purchase, '%Y%m%d') AS INTEGER), -1) AS date_sk, dc.customer_sk, dp.product_sk
      FROM (SELECT DISTINCT * FROM order_reviews) r JOIN orders_s o USING (order_id)
      LEFT JOIN (SELECT order_id, arg_min(product_id, order_item_id) AS fp FROM items GROUP BY 1) f USING (order_id)
      LEFT JOIN d_product dp ON dp.product_id = f.fp LEFT JOIN d_customer dc ON dc.customer_id = o.customer_id) x WHERE x.customer_sk IS NOT NULL AND x.customer_sk NOT IN (SELECT customer_sk FROM d_customer)) AS violations
UNION ALL
SELECT 'fact_reviews' AS fact_table, 'product_sk' AS key_column,
    (SELECT count(*) FROM (SELECT coalesce(CAST(strftime(o.purchase, '%Y%m%d') AS INTEGER), -1) AS date_sk, dc.customer_sk, dp.product_sk
      FROM (SELECT DISTINCT * FROM order_reviews) r JOIN orders_s o USING (order_id)
      LEFT JOIN (SELECT order_id, arg_min(product_id, order_item_id) AS fp FROM items GROUP BY 1) f USING (order_id)
      LEFT JOIN d_product dp ON dp.product_id = f.fp LEFT JOIN d_customer dc ON dc.customer_id = o.customer_id) x WHERE x.product_sk IS NOT NULL AND x.product_sk NOT IN (SELECT product_sk FROM d_product)) AS violations
UNION ALL
SELECT 'fact_payments' AS fact_table, 'date_sk' AS key_column,
    (SELECT count(*) FROM (SELECT coalesce(CAST(strftime(o.purchase, '%Y%m%d') AS INTEGER), -1) AS date_sk, dc.customer_sk
      FROM pays p JOIN orders_s o USING (order_id) LEFT JOIN d_customer dc ON dc.customer_id = o.customer_id) x WHERE x.date_sk IS NOT NULL AND x.date_sk NOT IN (SELECT date_sk FROM d_date)) AS violations
UNION ALL
SELECT 'fact_payments' AS fact_table, 'customer_sk' AS key_column,
    (SELECT count(*) FROM (SELECT coalesce(CAST(strftime(o.purchase, '%Y%m%d') AS INTEGER), -1) AS date_sk, dc.customer_sk
      FROM pays p JOIN orders_s o USING (order_id) LEFT JOIN d_customer dc ON dc.customer_id = o.customer_id) x WHERE x.customer_sk IS NOT NULL AND x.customer_sk NOT IN (SELECT customer_sk FROM d_customer)) AS violations
UNION ALL
SELECT 'fact_shipping' AS fact_table, 'date_sk' AS key_column,
    (SELECT count(*) FROM lines x WHERE x.date_sk IS NOT NULL AND x.date_sk NOT IN (SELECT date_sk FROM d_date)) AS violations
UNION ALL
SELECT 'fact_shipping' AS fact_table, 'seller_sk' AS key_column,
    (SELECT count(*) FROM lines x WHERE x.seller_sk IS NOT NULL AND x.seller_sk NOT IN (SELECT seller_sk FROM d_seller)) AS violations
UNION ALL
SELECT 'fact_shipping' AS fact_table, 'customer_sk' AS key_column,
    (SELECT count(*) FROM lines x WHERE x.customer_sk IS NOT NULL AND x.customer_sk NOT IN (SELECT customer_sk FROM d_customer)) AS violations
