-- revenue_vs_prior_year
-- uses: _star
SELECT year, month, cur AS net_revenue, ly AS revenue_ly,
    CASE WHEN ly IS NULL OR ly = 0 THEN NULL ELSE CAST(coalesce(cur, 0) - ly AS DOUBLE) / CAST(ly AS DOUBLE) END AS revenue_yoy
FROM (
    SELECT m.year, m.month,
        (SELECT CAST(sum(net_sales) AS DECIMAL(38,2)) FROM dated x WHERE x.year = m.year AND x.month = m.month) AS cur,
        (SELECT CAST(sum(net_sales) AS DECIMAL(38,2)) FROM dated x WHERE x.year = m.year - 1 AND x.month = m.month) AS ly
    FROM (SELECT DISTINCT year, month FROM d_date) m)
WHERE cur IS NOT NULL OR ly IS NOT NULL
