-- The ten products with the highest revenue.
SELECT product_id, product_name, category,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_quantity
FROM order_lines
GROUP BY ALL
ORDER BY total_sales DESC NULLS LAST,
    product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST
LIMIT 10
