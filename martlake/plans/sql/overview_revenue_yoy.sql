-- overview_revenue_yoy
-- uses: _star
SELECT month, gross_revenue,
    CASE WHEN ly IS NULL OR ly = 0 THEN NULL ELSE CAST(coalesce(cur, 0) - ly AS DOUBLE) / CAST(ly AS DOUBLE) END AS revenue_yoy
FROM (
    SELECT m.month,
        (SELECT CAST(sum(gross_sales) AS DECIMAL(38,2)) FROM dated x WHERE x.year <= 2025 AND x.month = m.month) AS gross_revenue,
        (SELECT sum(net_sales) FROM dated x WHERE x.year <= 2025 AND x.month = m.month) AS cur,
        (SELECT sum(net_sales) FROM dated x WHERE x.year BETWEEN 2022 AND 2024 AND x.month = m.month) AS ly
    FROM (SELECT DISTINCT month FROM d_date) m)
WHERE gross_revenue IS NOT NULL OR (ly IS NOT NULL AND ly <> 0)
