-- Line count and revenue of the year 2017.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
    FROM order_lines
)
SELECT count(*) AS sales_count_2017, round(sum(sales), 2)::DOUBLE AS total_sales_2017
FROM dated
WHERE year(order_day) = 2017
