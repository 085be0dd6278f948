-- dim_payment
-- uses: _star
SELECT * FROM d_payment
