-- date_hierarchy
-- uses: _star
SELECT source, CAST(d AS DATE) AS full_date, year(d) AS year, 'Qtr ' || quarter(d) AS quarter_label,
    month(d) AS month_number, strftime(d, '%B') AS month_name, day(d) AS day, strftime(d, '%b %Y') AS month_year
FROM (
    SELECT source, unnest(generate_series(CAST(make_date(year(lo), 1, 1) AS TIMESTAMP), CAST(make_date(year(hi), 12, 31) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
    FROM (
        SELECT 'campaign_start' AS source, min(start_date) AS lo, max(start_date) AS hi FROM marketing_campaigns
        UNION ALL SELECT 'campaign_end', min(end_date), max(end_date) FROM marketing_campaigns
        UNION ALL SELECT 'product_launch', min(launch_date), max(launch_date) FROM products
        UNION ALL SELECT 'customer_signup', min(signup_date), max(signup_date) FROM d_customer)
    WHERE lo IS NOT NULL)
