-- uses: _star
, persons AS (
    SELECT c.customer_unique_id AS person, d.order_id, d.full_date, d.year, d.month, d.net_sales,
           min(d.full_date) OVER (PARTITION BY c.customer_unique_id) AS first_date
    FROM dated d JOIN d_customer c USING (customer_sk)
)
SELECT CAST(year(first_date) AS INTEGER) AS cohort_year, CAST(month(first_date) AS INTEGER) AS cohort_month,
       12 * (year - year(first_date)) + month - month(first_date) AS months_since,
       count(DISTINCT person) AS retained_persons
FROM persons GROUP BY ALL
