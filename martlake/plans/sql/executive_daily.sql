-- executive_daily
-- uses: _star
SELECT full_date, CAST(sum(gross_sales) AS DECIMAL(38,2)) AS daily_gross_revenue,
    CAST(sum(net_sales) AS DECIMAL(38,2)) AS daily_net_revenue, CAST(sum(profit) AS DECIMAL(38,2)) AS daily_profit,
    count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM dated GROUP BY full_date
