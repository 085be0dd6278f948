-- customer_mapping
-- uses: _star
SELECT customer_id, customer_unique_id FROM customers
