-- overview_city_revenue
-- uses: _star
SELECT c.city, CAST(sum(d.net_sales) AS DECIMAL(38,2)) AS net_revenue
FROM dated d LEFT JOIN d_customer c USING (customer_sk) WHERE d.year <= 2025 GROUP BY c.city
