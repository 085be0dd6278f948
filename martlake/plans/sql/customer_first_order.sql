-- customer_first_order
-- uses: _star
SELECT c.customer_id, f.first_purchase, CAST(f.first_purchase AS DATE) AS signup_date,
    coalesce(f.order_count, 0) AS order_count
FROM customers c LEFT JOIN first_buy f USING (customer_id)
