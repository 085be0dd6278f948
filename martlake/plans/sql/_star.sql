-- Shared definitions: the star schema rebuilt in plain SQL from the raw feeds,
-- used by the per-query statements in this folder.
items AS (SELECT DISTINCT * FROM order_items),
pays AS (SELECT DISTINCT * FROM order_payments),
orders_s AS (
    SELECT order_id, customer_id, order_status,
           order_purchase_timestamp + INTERVAL 8 YEAR AS purchase,
           order_delivered_customer_date + INTERVAL 8 YEAR AS delivered,
           order_estimated_delivery_date + INTERVAL 8 YEAR AS estimated,
           carrier, shipping_method
    FROM shop_orders
),
main_pay AS (
    SELECT order_id, payment_type, payment_sequential, payment_value, n AS payment_count FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC, payment_sequential) AS rn,
               count(*) OVER (PARTITION BY order_id) AS n
        FROM pays
    ) WHERE rn = 1
),
d_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
           year(d) AS year, month(d) AS month
    FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(d)
),
first_buy AS (
    SELECT customer_id, min(purchase) AS first_purchase, count(*) AS order_count
    FROM orders_s GROUP BY customer_id
),
d_customer AS (
    SELECT row_number() OVER (ORDER BY c.customer_id) AS customer_sk, c.customer_id, c.gender,
           CASE WHEN c.age IS NOT NULL THEN least(greatest(c.age, 18), 75) END AS age,
           CASE WHEN c.age IS NULL THEN NULL
                WHEN least(greatest(c.age, 18), 75) <= 25 THEN '18-25'
                WHEN least(greatest(c.age, 18), 75) <= 35 THEN '26-35'
                WHEN least(greatest(c.age, 18), 75) <= 45 THEN '36-45'
                WHEN least(greatest(c.age, 18), 75) <= 55 THEN '46-55'
                ELSE '55+' END AS age_group,
           c.income_segment, c.city, c.state, c.country, c.loyalty_tier,
           CAST(f.first_purchase AS DATE) AS signup_date,
           c.preferred_channel, c.customer_segment, c.estimated_clv, c.customer_unique_id
    FROM customers c LEFT JOIN first_buy f USING (customer_id)
),
d_product AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_sk, product_id, sku, brand, collection,
           material, color, size, supplier, cost_price, mrp, launch_date, product_status
    FROM products
),
d_seller AS (SELECT row_number() OVER (ORDER BY seller_id) AS seller_sk, seller_id FROM sellers),
d_geo AS (
    SELECT row_number() OVER (ORDER BY zip_code) AS geography_sk, zip_code, state FROM (
        SELECT geolocation_zip_code_prefix AS zip_code, min(geolocation_state) AS state
        FROM geolocation GROUP BY 1
    )
),
d_payment AS (
    SELECT row_number() OVER (ORDER BY payment_type) AS payment_sk, payment_type
    FROM (SELECT DISTINCT payment_type FROM order_payments WHERE payment_type IS NOT NULL)
),
lines AS (
    SELECT i.order_id, i.order_item_id,
           coalesce(CAST(strftime(o.purchase, '%Y%m%d') AS INTEGER), -1) AS date_sk,
           dc.customer_sk, ds.seller_sk, dp.product_sk, dpay.payment_sk, dg.geography_sk,
           1 AS quantity,
           CAST(i.price * 20 AS DECIMAL(10,2)) AS unit_price,
           CAST(0 AS DECIMAL(10,2)) AS discount,
           dp.cost_price,
           o.order_status = 'delivered' AS is_delivered,
           CAST(i.price * 20 AS DECIMAL(15,2)) AS gross_sales,
           CAST(i.price * 20 AS DECIMAL(15,2)) AS net_sales,
           CAST(i.price * 20 - dp.cost_price AS DECIMAL(15,2)) AS profit,
           -- profit / net rounded half away from zero to 4 places, in exact integer cents
           CASE WHEN i.price = 0 OR dp.cost_price IS NULL THEN 0
                ELSE sign(i.price * 20 - dp.cost_price) * sign(i.price)
                     * ((abs(CAST((i.price * 20 - dp.cost_price) * 100 AS HUGEINT)) * 20000 + abs(CAST(i.price * 2000 AS HUGEINT)))
                        // (2 * abs(CAST(i.price * 2000 AS HUGEINT)))) / 10000.0 END AS margin,
           CAST(i.freight_value * 20 AS DECIMAL(10,2)) AS freight_cost,
           floor((epoch_us(o.delivered) - epoch_us(o.purchase)) / 86400000000) AS delivery_days,
           floor((epoch_us(o.estimated) - epoch_us(o.purchase)) / 86400000000) AS estimated_days,
           o.order_status, o.carrier, o.shipping_method
    FROM items i
    JOIN orders_s o USING (order_id)
    LEFT JOIN main_pay mp USING (order_id)
    LEFT JOIN d_payment dpay ON dpay.payment_type = mp.payment_type
    LEFT JOIN d_customer dc ON dc.customer_id = o.customer_id
    LEFT JOIN d_product dp ON dp.product_id = i.product_id
    LEFT JOIN d_seller ds ON ds.seller_id = i.seller_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
    LEFT JOIN d_geo dg ON dg.zip_code = s.seller_zip_code_prefix
),
dated AS (SELECT l.*, d.full_date, d.year, d.month FROM lines l JOIN d_date d USING (date_sk)),
prod_cat AS (
    SELECT dp.product_sk, p.product_category_name AS category_name,
           t.product_category_name_english AS category_name_english
    FROM d_product dp JOIN products p USING (product_id)
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
),
inv AS (SELECT DISTINCT * FROM inventory_snapshots),
d_warehouse AS (
    SELECT row_number() OVER (ORDER BY warehouse_id) AS warehouse_sk, warehouse_id, min(warehouse_name) AS warehouse_name
    FROM inventory_snapshots GROUP BY warehouse_id
),
f_inventory AS (
    SELECT i.inventory_id, CAST(strftime(i.snapshot_date, '%Y%m%d') AS INTEGER) AS date_sk, w.warehouse_sk, dp.product_sk,
           i.closing_stock, CAST(i.closing_stock * dp.cost_price AS DECIMAL(15,2)) AS inventory_value
    FROM inv i LEFT JOIN d_warehouse w USING (warehouse_id) LEFT JOIN d_product dp USING (product_id)
),
camps AS (SELECT DISTINCT * FROM marketing_campaigns),
d_campaign AS (SELECT row_number() OVER (ORDER BY campaign_id) AS campaign_sk, campaign_id FROM camps),
f_marketing AS (
    SELECT dc.campaign_sk, CAST(c.daily_spend * (c.end_date - c.start_date) AS DECIMAL(15,2)) AS spend,
           c.revenue_generated AS revenue
    FROM camps c JOIN d_campaign dc USING (campaign_id)
),
f_reviews AS (SELECT r.* FROM (SELECT DISTINCT * FROM order_reviews) r JOIN shop_orders o USING (order_id)),
f_payments AS (SELECT p.* FROM pays p JOIN shop_orders o USING (order_id)),
d_category AS (SELECT * FROM category_translation),
d_shipping AS (SELECT DISTINCT carrier, shipping_method FROM shop_orders WHERE carrier IS NOT NULL OR shipping_method IS NOT NULL),
d_date_sel AS (
    SELECT CAST(full_date AS TIMESTAMP) AS d FROM d_date WHERE full_date >= DATE '2022-12-20' AND full_date < DATE '2027-03-07'
),
prior_sales AS (
    SELECT CAST(d - INTERVAL 1 YEAR AS DATE) AS p, month(d) AS m FROM d_date_sel
    UNION
    SELECT make_date(y - 1, 2, 29), 2 FROM (
        SELECT year(d) AS y FROM d_date_sel WHERE month(d) = 2 AND day(d) IN (27, 28)
        GROUP BY 1 HAVING count(DISTINCT day(d)) = 2) WHERE (y - 1) % 4 = 0 AND ((y - 1) % 100 <> 0 OR (y - 1) % 400 = 0)
)
