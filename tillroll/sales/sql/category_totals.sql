-- Totals of the Technology category. The mean is truncated to thousandths, then rounded.
SELECT count(*) AS tech_count,
    round(sum(sales), 2)::DOUBLE AS tech_sales,
    round(
        ((sum(profit) * 10000)::HUGEINT // (10 * count(profit)))::DECIMAL(30, 0) * 0.001, 2
    )::DOUBLE AS tech_avg_profit
FROM order_lines
WHERE category = 'Technology'
