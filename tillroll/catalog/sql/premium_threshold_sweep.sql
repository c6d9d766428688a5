-- The cleaned catalogue under twelve pairs of thresholds.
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
), thresholds AS (
    SELECT min_rating, unnest([500, 1000, 2000, 5000])::BIGINT AS price_above
    FROM (SELECT unnest([3.5, 4.0, 4.5]) AS min_rating)
), passing AS (
    SELECT min_rating, price_above, product_id,
        count(*) AS listings, arg_min(initial_price, src_order) AS first_price
    FROM thresholds JOIN imputed ON rating >= min_rating AND initial_price > price_above
    WHERE title IS NOT NULL
    GROUP BY ALL
)
SELECT min_rating, price_above,
    coalesce(sum(listings), 0)::BIGINT AS passing_rows,
    count(listings) AS products,
    avg(first_price) AS avg_price
FROM thresholds LEFT JOIN passing USING (min_rating, price_above)
GROUP BY ALL
