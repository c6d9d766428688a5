-- The ten most repeated pairs of order and product.
SELECT order_id, product_id,
    count(*) AS line_occurrences,
    sum(quantity)::BIGINT AS total_qty_for_product
FROM order_lines
GROUP BY ALL
HAVING line_occurrences > 1
ORDER BY line_occurrences DESC, order_id NULLS FIRST, product_id NULLS FIRST
LIMIT 10
