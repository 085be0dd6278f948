WITH named AS (
    SELECT DISTINCT 'geolocation' AS feed, geolocation_zip_code_prefix AS zip_code, geolocation_state AS state, geolocation_lat AS lat,
        geolocation_lng AS lng, '' AS id, trim(regexp_replace(strip_accents(lower(geolocation_city)), '\s+', ' ', 'g')) AS city FROM geolocation
    UNION ALL
    SELECT 'customers', customer_zip_code_prefix, customer_state, NULL, NULL, customer_id,
        trim(regexp_replace(strip_accents(lower(customer_city)), '\s+', ' ', 'g')) FROM customers
    UNION ALL
    SELECT 'sellers', seller_zip_code_prefix, seller_state, NULL, NULL, seller_id,
        trim(regexp_replace(strip_accents(lower(seller_city)), '\s+', ' ', 'g')) FROM sellers
), spelled AS (
    SELECT zip_code, count(DISTINCT spelling) AS spellings FROM (
        SELECT geolocation_zip_code_prefix AS zip_code, geolocation_city AS spelling FROM geolocation
        UNION ALL SELECT customer_zip_code_prefix, customer_city FROM customers
        UNION ALL SELECT seller_zip_code_prefix, seller_city FROM sellers)
    GROUP BY zip_code
), ranked AS (
    SELECT zip_code, city, state, row_number() OVER (PARTITION BY zip_code ORDER BY count(*) DESC, city, state) AS place
    FROM named GROUP BY zip_code, city, state
)
SELECT r.zip_code, r.city, r.state, s.spellings, p.latitude, p.longitude
FROM ranked r JOIN spelled s USING (zip_code)
LEFT JOIN (SELECT zip_code, median(lat) AS latitude, median(lng) AS longitude FROM named WHERE feed = 'geolocation' GROUP BY zip_code) p USING (zip_code)
WHERE r.place = 1
