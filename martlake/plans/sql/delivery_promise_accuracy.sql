-- delivery_promise_accuracy
-- uses: _star
SELECT year, month, carrier, shipping_method, count(*) AS lines,
    count(*) FILTER (WHERE delivery_days IS NOT NULL AND estimated_days IS NOT NULL) AS delivered_lines,
    count(*) FILTER (WHERE delivery_days IS NOT NULL AND estimated_days IS NOT NULL AND delivery_days <= estimated_days) AS on_time_lines,
    CASE WHEN count(*) FILTER (WHERE delivery_days IS NOT NULL AND estimated_days IS NOT NULL) > 0
         THEN (count(*) FILTER (WHERE delivery_days IS NOT NULL AND estimated_days IS NOT NULL AND delivery_days <= estimated_days))
              / (count(*) FILTER (WHERE delivery_days IS NOT NULL AND estimated_days IS NOT NULL)) END AS on_time_share
FROM dated GROUP BY 1, 2, 3, 4
