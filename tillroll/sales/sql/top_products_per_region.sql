-- The ten best-selling products of every region.
WITH products AS (
    SELECT region, product_id, product_name, category, sum(sales) AS sales, sum(quantity) AS units
    FROM order_lines
    GROUP BY ALL
)
SELECT region,
    row_number() OVER (
        PARTITION BY region
        ORDER BY round(sales, 2) DESC NULLS LAST,
            product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST
    )::INTEGER AS position,
    product_id, product_name, category,
    round(sales, 2)::DOUBLE AS total_sales,
    units::BIGINT AS total_quantity,
    sales / nullif(sum(sales) OVER (PARTITION BY region), 0) AS region_share
FROM products
QUALIFY position <= 10
