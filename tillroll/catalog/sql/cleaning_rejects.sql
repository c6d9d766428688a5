-- Every discarded listing with the reason.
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
), judged AS (
    SELECT src_order, product_id,
        CASE WHEN title IS NULL THEN 'missing_title'
            WHEN initial_price IS NULL THEN 'missing_price'
            WHEN rating IS NULL OR rating < 4.0 THEN 'low_rating'
            WHEN initial_price <= 1000 THEN 'low_price' END AS fault,
        min(src_order) FILTER (fault IS NULL) OVER (PARTITION BY product_id) AS first_passing
    FROM imputed
)
SELECT src_order, product_id,
    coalesce(fault, 'duplicate') AS reason,
    CASE WHEN fault IS NULL THEN first_passing END AS kept_src_order
FROM judged
WHERE src_order IS DISTINCT FROM first_passing
