-- uses: _star
, persons AS (
    SELECT c.customer_unique_id AS person, d.order_id, d.full_date, d.year, d.month, d.net_sales,
           min(d.full_date) OVER (PARTITION BY c.customer_unique_id) AS first_date
    FROM dated d JOIN d_customer c USING (customer_sk)
), campaign_days AS (
    SELECT daily_spend, unnest(generate_series(CAST(start_date AS TIMESTAMP), end_date - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
    FROM camps
), spent AS (
    SELECT year(day) AS year, month(day) AS month, sum(daily_spend) AS spend FROM campaign_days GROUP BY 1, 2
), gained AS (
    SELECT year(first_date) AS year, month(first_date) AS month, count(DISTINCT person) AS n FROM persons GROUP BY 1, 2
)
SELECT year, month, coalesce(spend, 0) AS spend, coalesce(n, 0) AS new_persons,
       CAST(spend AS DOUBLE) / nullif(n, 0) AS acquisition_cost
FROM (SELECT year, month, CASE WHEN spend IS NULL THEN 0 ELSE spend END AS spend, n FROM spent FULL JOIN gained USING (year, month))
