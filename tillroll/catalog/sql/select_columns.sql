-- Every listing's place and its six product columns.
SELECT src_order, product_id, title, rating, ratings_count, initial_price, category
FROM product_listings
