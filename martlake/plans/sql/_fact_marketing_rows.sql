-- fact_marketing_rows: the fact's rows without its open row-id column
-- uses: _star
SELECT dc.campaign_sk, CAST(strftime(c.start_date, '%Y%m%d') AS INTEGER) AS date_sk,
    CAST(c.daily_spend * (c.end_date - c.start_date) AS DECIMAL(15,2)) AS spend, c.impressions, c.clicks,
    CAST(round_even(CASE WHEN c.impressions = 0 THEN 0 ELSE 100.0 * c.clicks / c.impressions END, 2) AS DECIMAL(10,4)) AS ctr,
    c.conversions, c.revenue_generated AS revenue,
    CAST(round_even(CASE WHEN c.daily_spend * (c.end_date - c.start_date) > 0
         THEN CAST(c.revenue_generated AS DOUBLE) / CAST(c.daily_spend * (c.end_date - c.start_date) AS DOUBLE) ELSE 0 END, 2) AS DECIMAL(10,4)) AS roas,
    CAST(round_even(CASE WHEN c.conversions > 0 THEN CAST(c.daily_spend * (c.end_date - c.start_date) AS DOUBLE) / c.conversions
         ELSE CAST(c.daily_spend * (c.end_date - c.start_date) AS DOUBLE) END, 2) AS DECIMAL(10,2)) AS cpa
FROM camps c JOIN d_campaign dc USING (campaign_id)
