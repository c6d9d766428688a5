WITH sightings AS (
    SELECT product_id, NULL::TIMESTAMP AS scraped_at,
        title, rating, ratings_count, initial_price, category
    FROM product_listings
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_order) = 1
    UNION ALL
    SELECT product_id, scraped_at, title, rating, ratings_count, initial_price, category
    FROM product_updates
    WHERE scraped_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, scraped_at ORDER BY update_id DESC) = 1
),
identified AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(rating) THEN rating END AS rating)
    FROM sightings
    WHERE product_id IS NOT NULL
),
starts AS (
    SELECT *
    FROM identified
    QUALIFY (title, rating, ratings_count, initial_price, category) IS DISTINCT FROM
        lag((title, rating, ratings_count, initial_price, category))
            OVER (PARTITION BY product_id ORDER BY scraped_at NULLS FIRST)
)
SELECT product_id, row_number() OVER in_time AS version_no,
    title, rating, ratings_count, initial_price, category,
    scraped_at AS valid_from, lead(scraped_at) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY product_id ORDER BY scraped_at NULLS FIRST)
