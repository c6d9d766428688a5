-- The listings rated at least 4.0 and priced above 1000.
SELECT src_order, product_id, title, rating, ratings_count, initial_price, category
FROM product_listings
WHERE NOT isnan(rating) AND rating >= 4.0 AND initial_price > 1000
