-- The first five raw listings.
SELECT * FROM product_listings ORDER BY src_order LIMIT 5
