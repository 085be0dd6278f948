-- dim_seller
-- uses: _star
SELECT * FROM d_seller
