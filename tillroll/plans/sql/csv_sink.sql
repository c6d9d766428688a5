-- What an export reads back as: the listings, with NaN and empty text as null.
SELECT * REPLACE (
    nullif(title, '') AS title,
    nullif(description, '') AS description,
    if(isnan(rating), NULL, rating) AS rating,
    nullif(category, '') AS category
)
FROM product_listings
