WITH sides AS (
    SELECT 1 AS is_base, title, rating, ratings_count, initial_price, category FROM product_listings
    UNION ALL
    SELECT 0, title, rating, ratings_count, initial_price, category FROM product_updates
),
names(column_name) AS (
    VALUES ('title'), ('rating'), ('ratings_count'), ('initial_price'), ('category')
),
counts AS (
    SELECT column_name,
        CASE column_name WHEN 'title' THEN title WHEN 'category' THEN category END AS label,
        CASE column_name WHEN 'ratings_count' THEN ratings_count
            WHEN 'initial_price' THEN initial_price END AS whole,
        CASE WHEN column_name = 'rating' AND NOT isnan(rating) THEN rating END AS fraction,
        sum(is_base) AS in_base, sum(1 - is_base) AS in_new
    FROM sides, names
    GROUP BY ALL
),
flagged AS (SELECT *, label IS NULL AND whole IS NULL AND fraction IS NULL AS missing FROM counts),
gaps AS (
    SELECT *,
        in_base / nullif(sum(in_base) OVER per_column, 0)
            - in_new / nullif(sum(in_new) OVER per_column, 0) AS gap
    FROM flagged
    WHERE NOT missing
    WINDOW per_column AS (PARTITION BY column_name)
),
running AS (
    SELECT *, sum(gap) OVER (PARTITION BY column_name ORDER BY whole, fraction) AS so_far FROM gaps
),
distances AS (
    SELECT column_name, count(*) FILTER (in_base = 0) AS unseen,
        CASE WHEN column_name IN ('title', 'category') THEN sum(abs(gap)) / 2
            ELSE max(abs(so_far)) END AS distance
    FROM running
    GROUP BY column_name
),
shares AS (
    SELECT column_name,
        sum(in_base * missing::INT) / nullif(sum(in_base), 0) AS base_missing_share,
        sum(in_new * missing::INT) / nullif(sum(in_new), 0) AS new_missing_share
    FROM flagged
    GROUP BY column_name
)
SELECT column_name, base_missing_share, new_missing_share, coalesce(unseen, 0) AS unseen_values,
    distance
FROM names LEFT JOIN shares USING (column_name) LEFT JOIN distances USING (column_name)
