-- Product ids grouped by the transitive closure of sharing a name.
WITH RECURSIVE namings AS (
    SELECT product_id, product_name, sum(sales) AS sales
    FROM order_lines
    WHERE trim(product_id, ' ') <> ''
    GROUP BY ALL
), links AS (
    SELECT DISTINCT a.product_id AS source, b.product_id AS target
    FROM namings AS a JOIN namings AS b USING (product_name)
    WHERE trim(product_name, ' ') <> ''
), reach (product_id, reached) AS (
    SELECT product_id, product_id FROM namings
    UNION
    SELECT product_id, target FROM reach JOIN links ON reached = source
), members AS (
    SELECT product_id, min(reached) AS group_id FROM reach GROUP BY ALL
), totals AS (
    SELECT group_id,
        count(DISTINCT product_id) AS group_size,
        round(sum(sales), 2)::DOUBLE AS group_sales
    FROM members JOIN namings USING (product_id)
    GROUP BY ALL
)
SELECT product_id, group_id, group_size, group_sales
FROM members JOIN totals USING (group_id)
