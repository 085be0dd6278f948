-- customer_channel_income
-- uses: _star
SELECT c.preferred_channel, c.income_segment, count(DISTINCT l.order_id) AS total_orders
FROM lines l JOIN d_customer c USING (customer_sk) WHERE c.city = 'Delhi' GROUP BY 1, 2
