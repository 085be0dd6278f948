-- overview_profit_customers
-- uses: _star
SELECT month, CAST(sum(profit) AS DECIMAL(38,2)) AS gross_profit,
    count(DISTINCT customer_sk) + max(CASE WHEN customer_sk IS NULL THEN 1 ELSE 0 END) AS customers
FROM dated WHERE year <= 2025 GROUP BY month
