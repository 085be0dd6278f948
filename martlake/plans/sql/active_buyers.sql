-- uses: _star
, bought AS (SELECT DISTINCT c.customer_unique_id AS person, d.full_date FROM dated d JOIN d_customer c USING (customer_sk)),
days AS (SELECT full_date FROM d_date WHERE full_date BETWEEN (SELECT min(full_date) FROM bought) AND (SELECT max(full_date) FROM bought))
SELECT d.full_date,
       count(DISTINCT person) FILTER (b.full_date = d.full_date) AS buyers_1,
       count(DISTINCT person) FILTER (b.full_date > d.full_date - 7) AS buyers_7,
       count(DISTINCT person) FILTER (b.full_date > d.full_date - 30) AS buyers_30,
       count(DISTINCT person) AS buyers_365
FROM days d LEFT JOIN bought b ON b.full_date <= d.full_date AND b.full_date > d.full_date - 365
GROUP BY d.full_date
