-- Totals per category and sub-category.
SELECT category, sub_category,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    sum(quantity)::BIGINT AS total_quantity_sold
FROM order_lines
GROUP BY ALL
