-- Ratings with gaps filled by the median.
WITH middle AS (
    SELECT (quantile_disc(rating, 0.5) - quantile_disc(-rating, 0.5)) / 2 AS median_rating
    FROM product_listings
    WHERE NOT isnan(rating)
)
SELECT src_order,
    coalesce(if(isnan(rating), NULL, rating), (SELECT median_rating FROM middle)) AS rating
FROM product_listings
