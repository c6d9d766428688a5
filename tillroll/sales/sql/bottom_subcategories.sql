-- The five least profitable sub-categories.
SELECT sub_category, category, round(sum(profit), 2)::DOUBLE AS total_profit
FROM order_lines
GROUP BY ALL
ORDER BY total_profit NULLS FIRST, sub_category NULLS FIRST, category NULLS FIRST
LIMIT 5
