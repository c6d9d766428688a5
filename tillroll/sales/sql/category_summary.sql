-- Totals per category. The mean discount is truncated to thousandths, then rounded.
SELECT category,
    count(*) AS order_line_count,
    sum(quantity)::BIGINT AS total_quantity_sold,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    round(
        ((sum(discount) * 100000)::HUGEINT // count(discount))::DECIMAL(30, 0) * 0.001, 2
    )::DOUBLE AS avg_discount_percentage
FROM order_lines
GROUP BY ALL
