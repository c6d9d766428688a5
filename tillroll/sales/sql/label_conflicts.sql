-- Ids with several names, segments or categories, and their most common one.
WITH labels (attribute, entity_id, value) AS (
    SELECT 'customer_name', customer_id, customer_name FROM order_lines
    UNION ALL SELECT 'segment', customer_id, segment FROM order_lines
    UNION ALL SELECT 'product_name', product_id, product_name FROM order_lines
    UNION ALL SELECT 'category', product_id, category FROM order_lines
), counted AS (
    SELECT *, count(*) AS n
    FROM labels
    WHERE trim(entity_id, ' ') <> '' AND trim(value, ' ') <> ''
    GROUP BY ALL
)
SELECT attribute, entity_id,
    count(*) AS distinct_values,
    first(value ORDER BY n DESC, value) AS main_value,
    max(n) AS main_lines,
    (sum(n) - max(n))::BIGINT AS other_lines
FROM counted
GROUP BY ALL
HAVING count(*) > 1
