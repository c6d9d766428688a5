-- The catalogue's shape after each cleaning stage.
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
), handled AS (
    SELECT * FROM imputed WHERE title IS NOT NULL AND initial_price IS NOT NULL
), filtered AS (
    SELECT * FROM handled WHERE rating >= 4.0 AND initial_price > 1000
), stages (stage_no, stage, n_rows, n_cols) AS (
    SELECT 1, 'loaded', count(*), 9 FROM imputed
    UNION ALL SELECT 2, 'nulls_handled', count(*), 9 FROM handled
    UNION ALL SELECT 3, 'filtered', count(*), 6 FROM filtered
    UNION ALL SELECT 4, 'deduplicated', count(*), 6 FROM (SELECT DISTINCT product_id FROM filtered)
)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS rows_removed
FROM stages
