-- dim_shipping
-- uses: _star
SELECT row_number() OVER (ORDER BY carrier NULLS FIRST, shipping_method NULLS FIRST) AS shipping_sk, carrier, shipping_method
FROM (SELECT DISTINCT carrier, shipping_method FROM shop_orders WHERE carrier IS NOT NULL OR shipping_method IS NOT NULL)
