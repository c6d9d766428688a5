-- Raw against clean lines and revenue per region.
WITH judged AS (
    SELECT *,
        (row_id IS NOT NULL AND profit IS NOT NULL AND sales > 0 AND coalesce(quantity, 1) > 0
            AND order_id <> '' AND order_date <> '' AND customer_id <> '' AND product_id <> ''
        ) IS TRUE AS passes,
        row_number() OVER (
            PARTITION BY row_id, order_id, order_date, customer_id, customer_name, segment, region,
                product_id, product_name, category, sub_category, sales, quantity, discount, profit
        ) = 1 AS is_first
    FROM order_lines
)
SELECT region,
    count(*) AS raw_lines,
    count(*) FILTER (NOT passes) AS failed_lines,
    count(*) FILTER (passes AND NOT is_first) AS repeated_lines,
    count(*) FILTER (passes AND is_first) AS clean_lines,
    round(sum(sales), 2)::DOUBLE AS raw_sales,
    round(sum(sales) FILTER (passes AND is_first), 2)::DOUBLE AS clean_sales,
    round(sum(profit) FILTER (passes AND is_first), 2)::DOUBLE AS clean_profit
FROM judged
GROUP BY ALL
