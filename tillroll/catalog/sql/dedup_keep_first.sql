-- The earliest whole listing of each product.
SELECT *
FROM product_listings
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_order) = 1
