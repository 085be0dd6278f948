-- fact_reviews_rows: the fact's rows without its open row-id column
-- uses: _star
SELECT r.review_id, r.order_id, coalesce(CAST(strftime(o.purchase, '%Y%m%d') AS INTEGER), -1) AS date_sk,
    dc.customer_sk, dp.product_sk, CAST(r.review_score AS DECIMAL(5,2)) AS review_score,
    CAST(r.review_score * 0.2 AS DECIMAL(5,2)) AS sentiment_score,
    CAST(coalesce(length(r.review_comment_message), 0) AS INTEGER) AS review_length
FROM (SELECT DISTINCT * FROM order_reviews) r
JOIN orders_s o USING (order_id)
LEFT JOIN (SELECT order_id, arg_min(product_id, order_item_id) AS first_product FROM items GROUP BY 1) f USING (order_id)
LEFT JOIN d_product dp ON dp.product_id = f.first_product
LEFT JOIN d_customer dc ON dc.customer_id = o.customer_id
