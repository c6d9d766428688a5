-- The listings that have a title and a price.
SELECT src_order, product_id, title, rating, ratings_count, initial_price, category
FROM product_listings
WHERE title IS NOT NULL AND initial_price IS NOT NULL
