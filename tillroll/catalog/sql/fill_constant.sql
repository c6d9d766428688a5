-- Numbers of ratings with gaps filled by 0.
SELECT src_order, coalesce(ratings_count, 0) AS ratings_count
FROM product_listings
