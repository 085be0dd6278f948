-- uses: _star
, positions AS (
    SELECT zip_code, median(lat) AS lat, median(lng) AS lng FROM (
        SELECT DISTINCT geolocation_zip_code_prefix AS zip_code, geolocation_state, geolocation_lat AS lat, geolocation_lng AS lng,
            trim(regexp_replace(strip_accents(lower(geolocation_city)), '\s+', ' ', 'g')) FROM geolocation)
    GROUP BY zip_code
), placed AS (
    SELECT s.seller_state, c.customer_state, l.freight_cost, l.delivery_days, l.estimated_days,
        round(2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS km
    FROM lines l JOIN items i USING (order_id, order_item_id) JOIN shop_orders o USING (order_id)
    LEFT JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN positions a ON a.zip_code = s.seller_zip_code_prefix LEFT JOIN positions b ON b.zip_code = c.customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS lines, avg(km) AS mean_distance_km, CAST(sum(freight_cost) AS DOUBLE) / count(freight_cost) AS mean_freight,
    avg(delivery_days) AS mean_delivery_days,
    count(*) FILTER (WHERE delivery_days > estimated_days) / nullif(count(*) FILTER (WHERE delivery_days IS NOT NULL AND estimated_days IS NOT NULL), 0) AS late_share
FROM placed GROUP BY seller_state, customer_state
