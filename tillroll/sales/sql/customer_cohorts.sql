-- Retention and revenue by month of first purchase.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
    FROM order_lines
), placed AS (
    SELECT customer_id, sales, order_day,
        date_trunc('month', min(order_day) OVER (PARTITION BY customer_id)) AS cohort
    FROM dated
    WHERE order_day IS NOT NULL AND trim(customer_id, ' ') <> ''
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, order_day)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    count(DISTINCT customer_id) / cohort_size AS retention,
    round(sum(sales), 2)::DOUBLE AS total_sales
FROM placed JOIN sizes USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
