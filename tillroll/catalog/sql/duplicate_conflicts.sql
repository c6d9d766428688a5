-- How the repeated listings of each product disagree.
SELECT product_id,
    count(*) AS listings,
    min(src_order) AS first_src_order,
    count(DISTINCT (title, rating, ratings_count, initial_price, category)) AS distinct_versions,
    min(initial_price) AS min_price,
    max(initial_price) AS max_price,
    min(rating) AS min_rating,
    max(rating) AS max_rating
FROM (SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM product_listings)
GROUP BY ALL
HAVING count(*) > 1
