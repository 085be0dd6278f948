-- customer_age_loyalty
-- uses: _star
SELECT c.age_group, c.loyalty_tier, count(DISTINCT l.customer_sk) AS customers
FROM lines l JOIN d_customer c USING (customer_sk) WHERE c.city = 'Delhi' GROUP BY 1, 2
