-- uses: _star
, tied AS (
    SELECT DISTINCT r.review_id, r.order_id, r.review_score, i.seller_id FROM f_reviews r JOIN items i USING (order_id)
)
SELECT seller_id, count(*) AS reviews, avg(review_score) AS mean_score,
       count(*) FILTER (EXISTS (FROM items i WHERE i.order_id = tied.order_id AND i.seller_id <> tied.seller_id)) AS shared_reviews
FROM tied GROUP BY seller_id
