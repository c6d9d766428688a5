-- The ten products with the highest revenue.
SELECT row_number() OVER (
        ORDER BY round(sum(sales), 2) DESC NULLS LAST,
            product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST
    )::INTEGER AS position,
    product_id, product_name, category,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    sum(quantity)::BIGINT AS total_quantity
FROM order_lines
GROUP BY product_id, product_name, category
QUALIFY position <= 10
