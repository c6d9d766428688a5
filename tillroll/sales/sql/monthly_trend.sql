-- Revenue, profit and distinct orders per month.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
    FROM order_lines
)
SELECT strftime(order_day, '%Y-%m') AS order_month,
    round(sum(sales), 2)::DOUBLE AS total_sales,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    count(DISTINCT order_id) AS unique_orders
FROM dated
GROUP BY ALL
