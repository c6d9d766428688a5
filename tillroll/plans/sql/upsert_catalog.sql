-- Each product's newest sighting or else its first listing, with what changed.
WITH stored AS (
    SELECT product_id, initial_price AS previous_price,
        struct_pack(
            title, rating := if(isnan(rating), NULL, rating), ratings_count, initial_price, category
        ) AS was
    FROM product_listings
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_order) = 1
), newest AS (
    SELECT product_id,
        struct_pack(
            title, rating := if(isnan(rating), NULL, rating), ratings_count, initial_price, category
        ) AS seen
    FROM product_updates
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY scraped_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT product_id,
    unnest(coalesce(seen, was)),
    CASE WHEN was IS NULL THEN 'inserted'
        WHEN seen IS NOT NULL AND seen IS DISTINCT FROM was THEN 'updated'
        ELSE 'unchanged' END AS change,
    previous_price
FROM stored FULL JOIN newest USING (product_id)
