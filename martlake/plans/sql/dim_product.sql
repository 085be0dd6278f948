-- dim_product
-- uses: _star
SELECT * FROM d_product
