-- customer_age_bands
-- uses: _star
SELECT customer_id, age, age_group FROM d_customer
