-- Totals per region. The margin is truncated to thousandths, then rounded.
SELECT region,
    count(*) AS order_line_count,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    round((
        (sum(profit) * 10000)::HUGEINT * 100000 // nullif(sum(sales) * 10000, 0)::HUGEINT
    )::DECIMAL(30, 0) * 0.001, 2)::DOUBLE AS profit_margin_percentage
FROM order_lines
GROUP BY ALL
