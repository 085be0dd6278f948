-- uses: _star
, persons AS (
    SELECT c.customer_unique_id AS person, d.order_id, d.full_date, d.year, d.month, d.net_sales,
           min(d.full_date) OVER (PARTITION BY c.customer_unique_id) AS first_date
    FROM dated d JOIN d_customer c USING (customer_sk)
), early AS (
    SELECT person, first_date, count(DISTINCT order_id) AS orders
    FROM persons WHERE full_date <= first_date + 90 GROUP BY person, first_date
)
SELECT year(first_date) AS cohort_year, month(first_date) AS cohort_month, count(*) AS persons,
       count(*) FILTER (orders > 1) AS repeat_persons, avg(CASE WHEN orders > 1 THEN 1.0 ELSE 0.0 END) AS repeat_rate
FROM early GROUP BY 1, 2
