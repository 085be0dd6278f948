-- sales_vs_last_year
-- uses: _star
SELECT * FROM (
    SELECT m.m AS month,
        (SELECT CAST(sum(x.net_sales) AS DECIMAL(38,2)) FROM dated x
          WHERE x.month = m.m AND x.full_date >= DATE '2022-12-20' AND x.full_date < DATE '2027-03-07') AS net_revenue,
        (SELECT CAST(sum(x.net_sales) AS DECIMAL(38,2)) FROM dated x
          WHERE x.full_date IN (SELECT p FROM prior_sales WHERE prior_sales.m = m.m)) AS revenue_ly
    FROM (SELECT DISTINCT month(d) AS m FROM d_date_sel) m)
WHERE net_revenue IS NOT NULL OR revenue_ly IS NOT NULL
