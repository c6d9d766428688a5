-- The products that lose money in the five least profitable sub-categories.
WITH worst AS (
    SELECT sub_category AS worst_sub_category, category AS worst_category
    FROM order_lines
    GROUP BY sub_category, category
    ORDER BY round(sum(profit), 2) NULLS FIRST, sub_category NULLS FIRST, category NULLS FIRST
    LIMIT 5
)
SELECT sub_category, category, product_id,
    count(*) AS order_line_count,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    avg(discount) AS avg_discount,
    sum(profit) / sum(sum(profit)) OVER (PARTITION BY sub_category, category) AS loss_share
FROM order_lines
JOIN worst
    ON sub_category IS NOT DISTINCT FROM worst_sub_category
    AND category IS NOT DISTINCT FROM worst_category
GROUP BY sub_category, category, product_id
HAVING sum(profit) < 0
