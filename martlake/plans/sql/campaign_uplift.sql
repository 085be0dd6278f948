-- uses: _star
, daily AS (SELECT strptime(date_sk::VARCHAR, '%Y%m%d')::DATE AS day, sum(net_sales) AS net_sales FROM lines WHERE date_sk > 0 GROUP BY day),
ran AS (SELECT DISTINCT *, end_date - start_date AS days FROM marketing_campaigns WHERE end_date > start_date),
sums AS (
    SELECT campaign_id, days, revenue_generated AS claimed_revenue, start_date, end_date,
           coalesce(sum(net_sales) FILTER (day >= start_date), 0) AS revenue,
           coalesce(sum(net_sales) FILTER (day < start_date), 0) AS revenue_before
    FROM ran LEFT JOIN daily ON day >= start_date - days::INTEGER AND day < end_date GROUP BY ALL
)
SELECT campaign_id, days, claimed_revenue, revenue, revenue_before,
       CASE WHEN revenue_before <> 0 THEN revenue::DOUBLE / revenue_before::DOUBLE END AS revenue_ratio,
       start_date - days::INTEGER >= (SELECT min(day) FROM daily) AND end_date - 1 <= (SELECT max(day) FROM daily) AS covered
FROM sums
