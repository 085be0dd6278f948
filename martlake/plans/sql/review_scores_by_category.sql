-- review_scores_by_category
-- uses: _star
SELECT pc.category_name_english AS category, count(*) AS reviews, avg(r.review_score) AS avg_score,
    count(*) FILTER (WHERE r.review_score <= 2) / count(*) AS low_score_share
FROM (SELECT DISTINCT * FROM order_reviews) r
JOIN orders_s o USING (order_id)
LEFT JOIN (SELECT order_id, arg_min(product_id, order_item_id) AS fp FROM items GROUP BY 1) f USING (order_id)
LEFT JOIN d_product dp ON dp.product_id = f.fp
LEFT JOIN prod_cat pc ON pc.product_sk = dp.product_sk
GROUP BY 1
