-- The frequent sets of sub-categories, grown one member at a time with the orders that hold them.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, sub_category
    FROM order_lines
    WHERE trim(order_id, ' ') <> '' AND trim(sub_category, ' ') <> ''
), baskets AS (
    SELECT count(DISTINCT order_id) AS total, greatest(5, total * 0.001) AS needed FROM members
), items AS (
    SELECT sub_category AS item, list(order_id) AS holders
    FROM members
    GROUP BY ALL
    HAVING count(*) >= (SELECT needed FROM baskets)
), item_sets (names, orders) AS (
    SELECT [item], holders FROM items
    UNION ALL
    SELECT list_append(names, item), list_intersect(orders, holders) AS shared
    FROM item_sets JOIN items ON item > names[-1]
    WHERE len(shared) >= (SELECT needed FROM baskets)
)
SELECT array_to_string(names, '|') AS sub_categories,
    len(names)::INTEGER AS set_size,
    len(orders) AS order_count,
    len(orders) / (SELECT total FROM baskets) AS support
FROM item_sets
