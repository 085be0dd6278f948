-- payment_mix
-- uses: _star
SELECT d.year, d.month, p.payment_type AS payment_method, count(*) AS payments, count(DISTINCT p.order_id) AS orders,
    CAST(sum(CAST(p.payment_value * 20 AS DECIMAL(15,2))) AS DECIMAL(38,2)) AS payment_value,
    avg(p.payment_installments) AS avg_installments
FROM pays p JOIN orders_s o USING (order_id)
JOIN d_date d ON d.date_sk = coalesce(CAST(strftime(o.purchase, '%Y%m%d') AS INTEGER), -1)
GROUP BY 1, 2, 3
