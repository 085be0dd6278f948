-- order_main_payment
-- uses: _star
SELECT order_id, payment_type, payment_sequential, payment_value, payment_count FROM main_pay
