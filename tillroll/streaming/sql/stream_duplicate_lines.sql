-- Every pair of order and product on more than one line.
SELECT order_id, product_id,
    count(*) AS line_occurrences,
    sum(quantity)::BIGINT AS total_qty_for_product
FROM order_lines
GROUP BY ALL
HAVING line_occurrences > 1
