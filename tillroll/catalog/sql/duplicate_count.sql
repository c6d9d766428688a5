-- The number of listings beyond the first of each product.
SELECT count(*) AS duplicate_rows
FROM (SELECT 1 FROM product_listings QUALIFY row_number() OVER (PARTITION BY product_id) > 1)
