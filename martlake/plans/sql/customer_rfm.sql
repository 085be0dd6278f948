-- uses: _star
, persons AS (
    SELECT c.customer_unique_id AS person, d.order_id, d.full_date, d.year, d.month, d.net_sales,
           min(d.full_date) OVER (PARTITION BY c.customer_unique_id) AS first_date
    FROM dated d JOIN d_customer c USING (customer_sk)
), totals AS (
    SELECT person AS customer_unique_id, max(full_date) AS last_purchase, count(DISTINCT order_id) AS orders,
           sum(net_sales) AS revenue
    FROM persons GROUP BY person
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS revenue_score
FROM totals
