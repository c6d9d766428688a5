-- Ratings with gaps filled by the category's median, or else the overall one.
WITH medians AS (
    SELECT src_order, category,
        if(isnan(rating), NULL, rating) AS given,
        median(given) OVER (PARTITION BY category) AS of_category,
        median(given) OVER () AS overall
    FROM product_listings
)
SELECT src_order, category,
    coalesce(given, of_category, overall) AS rating,
    CASE WHEN given IS NOT NULL THEN 'given'
        WHEN of_category IS NOT NULL THEN 'category'
        WHEN overall IS NOT NULL THEN 'overall'
        ELSE 'none' END AS rating_source
FROM medians
