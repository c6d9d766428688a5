-- The first five products of the cleaned catalogue.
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
), kept AS (
    SELECT src_order, product_id, title, rating, ratings_count, initial_price, category
    FROM imputed
    WHERE title IS NOT NULL AND rating >= 4.0 AND initial_price > 1000
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_order) = 1
)
SELECT * FROM kept ORDER BY src_order LIMIT 5
