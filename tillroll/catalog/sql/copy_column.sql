-- Every listing's price beside its initial price.
SELECT src_order, product_id, initial_price, initial_price AS price
FROM product_listings
