-- All products with positive revenue, and their cumulative share of it.
WITH products AS (
    SELECT product_id, sum(sales)::DECIMAL(28, 4) AS total_sales
    FROM order_lines
    WHERE trim(product_id, ' ') <> ''
    GROUP BY ALL
    HAVING sum(sales) > 0
)
SELECT *,
    row_number() OVER best_first AS position,
    sum(total_sales) OVER best_first / sum(total_sales) OVER () AS cumulative_share
FROM products
WINDOW best_first AS (ORDER BY total_sales DESC, product_id)
