-- uses: _star
, days AS (
    SELECT pc.category_name_english AS category, date_diff('day', d.full_date, max(d.full_date) OVER ()) // 28 AS four_weeks, d.quantity
    FROM dated d LEFT JOIN prod_cat pc USING (product_sk)
), units AS (
    SELECT category, coalesce(sum(quantity) FILTER (WHERE four_weeks = 0), 0) AS now, coalesce(sum(quantity) FILTER (WHERE four_weeks < 6), 0) AS now_long,
        coalesce(sum(quantity) FILTER (WHERE four_weeks = 1), 0) AS before,
        coalesce(sum(quantity) FILTER (WHERE four_weeks BETWEEN 1 AND 6), 0) AS before_long
    FROM days GROUP BY category
)
SELECT category, CAST(now AS BIGINT) AS actual_units,
    coalesce(sum(before) OVER () * (before_long / nullif(sum(before_long) OVER (), 0)), 0.0) AS test_units,
    coalesce(sum(now) OVER () * (now_long / nullif(sum(now_long) OVER (), 0)), 0.0) AS forecast_units
FROM units
