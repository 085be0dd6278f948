-- uses: _star
, sent AS (SELECT order_id, order_item_id, shipment_id, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY shipped_at, shipment_id) AS n
           FROM shipments WHERE shipped_at IS NOT NULL),
per_order AS (
    SELECT year, month, order_id, count(*) AS lines, count(shipment_id) AS shipped, count(DISTINCT shipment_id) AS parcels
    FROM dated LEFT JOIN (SELECT * FROM sent WHERE n = 1) USING (order_id, order_item_id) GROUP BY year, month, order_id
)
SELECT year, month, sum(lines) AS ordered_lines, sum(shipped) AS shipped_lines, sum(shipped) / sum(lines) AS line_fill_rate,
       count(*) AS orders, count(*) FILTER (lines = shipped) AS complete_orders,
       count(*) FILTER (lines = shipped) / count(*) AS order_fill_rate, count(*) FILTER (parcels > 1) AS split_orders
FROM per_order GROUP BY year, month
