-- campaign_kpis
-- uses: _star
SELECT campaign_id, days, total_spend,
    CAST(round_even(CASE WHEN impressions = 0 THEN 0 ELSE 100.0 * clicks / impressions END, 2) AS DECIMAL(10,2)) AS ctr,
    CAST(round_even(CASE WHEN clicks = 0 THEN 0 ELSE 100.0 * conversions / clicks END, 2) AS DECIMAL(10,2)) AS conversion_rate,
    CAST(round_even(CASE WHEN total_spend > 0 THEN CAST(revenue_generated AS DOUBLE) / CAST(total_spend AS DOUBLE) ELSE 0 END, 2) AS DECIMAL(12,2)) AS roas,
    CAST(round_even(CASE WHEN conversions > 0 THEN CAST(total_spend AS DOUBLE) / conversions ELSE total_spend END, 2) AS DECIMAL(18,2)) AS cpa
FROM (SELECT *, CAST(end_date - start_date AS INTEGER) AS days,
             CAST(daily_spend * (end_date - start_date) AS DECIMAL(18,2)) AS total_spend
      FROM (SELECT DISTINCT * FROM marketing_campaigns))
