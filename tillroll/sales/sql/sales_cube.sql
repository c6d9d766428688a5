-- Totals by region, category and year, with all subtotals.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
    FROM order_lines
)
SELECT region, category, order_year,
    grouping(region) = 1 AS all_regions,
    grouping(category) = 1 AS all_categories,
    grouping(order_year) = 1 AS all_years,
    count(*) AS order_line_count,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    count(DISTINCT order_id) AS unique_orders
FROM (SELECT *, year(order_day)::INTEGER AS order_year FROM dated)
GROUP BY CUBE (region, category, order_year)
HAVING count(*) > 0
