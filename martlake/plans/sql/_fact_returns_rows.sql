-- fact_returns_rows: the fact's rows without its open row-id column
-- uses: _star
SELECT order_id, order_item_id, date_sk, customer_sk, product_sk, CAST(NULL AS VARCHAR) AS reason,
    net_sales AS return_value, net_sales AS refund_amount, CAST(NULL AS INTEGER) AS days_to_return
FROM lines WHERE order_status = 'canceled'
