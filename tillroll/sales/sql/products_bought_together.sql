-- The pairs of products that share at least three orders, by brute force.
WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM order_lines
    WHERE trim(order_id, ' ') <> '' AND trim(product_id, ' ') <> ''
    GROUP BY order_id, product_id
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
        a.orders AS orders_a, b.orders AS orders_b
    FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *,
    shared_orders * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b) AS lift
FROM pairs
WHERE shared_orders >= 3
