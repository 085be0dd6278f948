-- sales_kpis
-- uses: _star
SELECT CAST(sum(gross_sales) AS DECIMAL(38,2)) AS gross_revenue,
    (SELECT CAST(sum(x.net_sales) AS DECIMAL(38,2)) FROM dated x WHERE x.full_date IN (SELECT p FROM prior_sales)) AS revenue_ly,
    count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_units
FROM dated WHERE full_date >= DATE '2022-12-20' AND full_date < DATE '2027-03-07'
