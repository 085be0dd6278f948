-- ytd_mtd_revenue
-- uses: _star
SELECT * FROM (
    SELECT m.year, m.month,
        (SELECT CAST(sum(net_sales) AS DECIMAL(38,2)) FROM dated x WHERE x.year = m.year AND x.month = m.month) AS mtd_revenue,
        (SELECT CAST(sum(net_sales) AS DECIMAL(38,2)) FROM dated x WHERE x.year = m.year AND x.month <= m.month) AS ytd_revenue
    FROM (SELECT DISTINCT year, month FROM d_date) m) WHERE ytd_revenue IS NOT NULL
