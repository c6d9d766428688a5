-- Count and revenue of the lines above 1000.
SELECT count(*) AS high_value_count, round(sum(sales), 2)::DOUBLE AS high_value_sales_total
FROM order_lines
WHERE sales > 1000
