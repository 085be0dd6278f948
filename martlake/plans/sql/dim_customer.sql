-- dim_customer
-- uses: _star
SELECT customer_sk, customer_id, gender, age, age_group, income_segment, city, state, country, loyalty_tier,
    signup_date, preferred_channel, customer_segment, estimated_clv FROM d_customer
