-- overview_kpis
-- uses: _star
SELECT CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_revenue, count(DISTINCT order_id) AS total_orders,
    CAST(sum(profit) AS DECIMAL(38,2)) AS gross_profit,
    CAST(sum(net_sales) FILTER (WHERE year = 2025) AS DECIMAL(38,2)) AS ytd_revenue,
    CAST(sum(quantity) AS BIGINT) AS total_units
FROM dated WHERE year <= 2025
