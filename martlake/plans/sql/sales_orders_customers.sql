-- sales_orders_customers
-- uses: _star
SELECT month, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_sk) + max(CASE WHEN customer_sk IS NULL THEN 1 ELSE 0 END) AS customers
FROM dated WHERE full_date >= DATE '2022-12-20' AND full_date < DATE '2027-03-07' GROUP BY month
