-- The numbers of listings and of their columns other than src_order.
SELECT count(*) AS n_rows, 9 AS n_cols
FROM product_listings
