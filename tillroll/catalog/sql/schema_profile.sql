-- Type and number of present values per column.
WITH counted (position, column_name, dtype, non_null_count) AS (
    SELECT 0, 'product_id', 'bigint', count(product_id) FROM product_listings
    UNION ALL SELECT 1, 'title', 'string', count(title) FROM product_listings
    UNION ALL SELECT 2, 'description', 'string', count(description) FROM product_listings
    UNION ALL SELECT 3, 'rating', 'double', count(*) FROM product_listings WHERE NOT isnan(rating)
    UNION ALL SELECT 4, 'ratings_count', 'bigint', count(ratings_count) FROM product_listings
    UNION ALL SELECT 5, 'initial_price', 'bigint', count(initial_price) FROM product_listings
    UNION ALL SELECT 6, 'in_stock', 'boolean', count(in_stock) FROM product_listings
    UNION ALL SELECT 7, 'category', 'string', count(category) FROM product_listings
    UNION ALL SELECT 8, 'listed_on', 'date', count(listed_on) FROM product_listings
)
SELECT *, (SELECT count(*) FROM product_listings) AS n_rows, 9 AS n_cols
FROM counted
