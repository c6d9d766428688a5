-- The imputed listings that have a title and a price.
WITH middle AS (
    SELECT (quantile_disc(rating, 0.5) - quantile_disc(-rating, 0.5)) / 2 AS median_rating
    FROM product_listings
    WHERE NOT isnan(rating)
), imputed AS (
    SELECT * REPLACE (
        coalesce(if(isnan(rating), NULL, rating), (SELECT median_rating FROM middle)) AS rating,
        coalesce(ratings_count, 0) AS ratings_count
    )
    FROM product_listings
)
SELECT src_order, product_id, title, rating, ratings_count, initial_price, category
FROM imputed
WHERE title IS NOT NULL AND initial_price IS NOT NULL
