-- Margin and losing lines per category and discount level.
SELECT category, discount,
    count(*) AS order_line_count,
    count(*) FILTER (profit < 0) AS loss_lines,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    sum(profit) / nullif(sum(sales), 0) AS profit_margin
FROM order_lines
GROUP BY ALL
