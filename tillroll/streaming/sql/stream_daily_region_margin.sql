-- Revenue and margin per day and region, without the lines over a week late.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
    FROM order_lines
)
SELECT order_day, region,
    count(*) FILTER (in_time) AS order_line_count,
    count(*) FILTER (NOT in_time) AS late_lines,
    round(sum(sales) FILTER (in_time), 2)::DOUBLE AS total_sales,
    round(sum(profit) FILTER (in_time), 2)::DOUBLE AS total_profit,
    sum(profit) FILTER (in_time) / nullif(sum(sales) FILTER (in_time), 0) AS profit_margin
FROM (SELECT *, loaded_at::DATE - order_day <= 7 AS in_time FROM dated)
WHERE order_day IS NOT NULL
GROUP BY ALL
