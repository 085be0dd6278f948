-- cohort_analysis_every_month
-- uses: _star
SELECT CAST(c.year AS INTEGER) AS cohort_year, CAST(c.month AS INTEGER) AS cohort_month,
    CAST(12 * (a.year - c.year) + (a.month - c.month) AS INTEGER) AS months_since,
    count(DISTINCT c.customer_sk) AS retained_customers
FROM (SELECT DISTINCT customer_sk, year, month FROM dated WHERE customer_sk IS NOT NULL) c
JOIN (SELECT DISTINCT customer_sk, year, month FROM dated WHERE customer_sk IS NOT NULL) a USING (customer_sk)
GROUP BY 1, 2, 3
