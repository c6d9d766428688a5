-- Monthly and year-to-date revenue per category, with growth rates.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
    FROM order_lines
), monthly AS (
    SELECT category, date_trunc('month', order_day) AS starts, sum(sales) AS sales
    FROM dated
    WHERE order_day IS NOT NULL
    GROUP BY ALL
)
SELECT now.category,
    strftime(now.starts, '%Y-%m') AS order_month,
    round(now.sales, 2)::DOUBLE AS total_sales,
    round(
        sum(now.sales) OVER (PARTITION BY now.category, year(now.starts) ORDER BY now.starts), 2
    )::DOUBLE AS ytd_sales,
    (now.sales - last_month.sales) / last_month.sales AS mom_growth,
    (now.sales - last_year.sales) / last_year.sales AS yoy_growth
FROM monthly AS now
LEFT JOIN monthly AS last_month
    ON last_month.category IS NOT DISTINCT FROM now.category
    AND last_month.starts + INTERVAL 1 MONTH = now.starts AND last_month.sales > 0
LEFT JOIN monthly AS last_year
    ON last_year.category IS NOT DISTINCT FROM now.category
    AND last_year.starts + INTERVAL 1 YEAR = now.starts AND last_year.sales > 0
