-- The premium catalogue with the new products of the updates.
WITH middle AS (
    SELECT (quantile_disc(rating, 0.5) - quantile_disc(-rating, 0.5)) / 2 AS median_rating
    FROM product_listings
    WHERE NOT isnan(rating)
), sightings AS (
    SELECT false AS added, src_order AS place, * FROM product_listings
    UNION ALL BY NAME
    SELECT true AS added, update_id AS place, * FROM product_updates
), imputed AS (
    SELECT * REPLACE (
        coalesce(if(isnan(rating), NULL, rating), (SELECT median_rating FROM middle)) AS rating,
        coalesce(ratings_count, 0) AS ratings_count
    )
    FROM sightings
)
SELECT product_id, title, rating, ratings_count, initial_price, category, added
FROM imputed
WHERE title IS NOT NULL AND rating >= 4.0 AND initial_price > 1000
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY added, place) = 1
