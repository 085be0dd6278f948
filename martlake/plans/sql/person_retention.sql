-- uses: _star
, persons AS (
    SELECT c.customer_unique_id AS person, d.order_id, d.full_date, d.year, d.month, d.net_sales,
           min(d.full_date) OVER (PARTITION BY c.customer_unique_id) AS first_date
    FROM dated d JOIN d_customer c USING (customer_sk)
)
SELECT year, month,
       count(DISTINCT person) FILTER (full_date = first_date) AS new_persons,
       count(DISTINCT person) FILTER (full_date > first_date) AS returning_persons
FROM persons GROUP BY year, month
