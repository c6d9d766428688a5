-- Size, value and profit of every order.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
    FROM order_lines
)
SELECT order_id,
    min(order_day) AS first_date,
    count(*) AS order_line_count,
    count(DISTINCT product_id) FILTER (trim(product_id, ' ') <> '') AS unique_products,
    sum(quantity)::BIGINT AS total_quantity,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    round(sum(profit), 2)::DOUBLE AS total_profit
FROM dated
WHERE trim(order_id, ' ') <> ''
GROUP BY ALL
