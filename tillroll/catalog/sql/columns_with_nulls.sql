-- Missing values of the columns that have any.
WITH counted AS (
    SELECT count(*) - count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM product_listings)
)
SELECT * FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
