-- fact_shipping_rows: the fact's rows without its open row-id column
-- uses: _star
SELECT order_id, order_item_id, date_sk, seller_sk, customer_sk, carrier, shipping_method,
    freight_cost AS shipping_cost, CAST(estimated_days AS INTEGER) AS estimated_days,
    CAST(delivery_days AS INTEGER) AS actual_days, coalesce(delivery_days > estimated_days, false) AS late_delivery
FROM lines
