-- fact_payments_rows: the fact's rows without its open row-id column
-- uses: _star
SELECT p.order_id, p.payment_sequential, coalesce(CAST(strftime(o.purchase, '%Y%m%d') AS INTEGER), -1) AS date_sk,
    dc.customer_sk, p.payment_type AS payment_method, p.payment_installments AS installments,
    CAST(p.payment_value * 20 AS DECIMAL(15,2)) AS payment_value
FROM pays p JOIN orders_s o USING (order_id) LEFT JOIN d_customer dc ON dc.customer_id = o.customer_id
