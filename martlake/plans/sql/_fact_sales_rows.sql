-- fact_sales_rows: the fact's rows without its open row-id column
-- uses: _star
SELECT order_id, order_item_id, date_sk, customer_sk, seller_sk, product_sk, payment_sk, geography_sk,
    quantity, unit_price, discount, freight_cost, cost_price, gross_sales, net_sales, profit, margin,
    CAST(delivery_days AS INTEGER) AS delivery_days, is_delivered
FROM lines
