-- Spend, profit, orders, recency and rank of every customer.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
    FROM order_lines
), customers AS (
    SELECT customer_id,
        round(sum(sales), 2)::DOUBLE AS total_spend,
        round(sum(profit), 2)::DOUBLE AS total_profit,
        count(DISTINCT order_id) FILTER (trim(order_id, ' ') <> '') AS total_orders,
        min(order_day) AS first_date,
        max(order_day) AS last_date
    FROM dated
    WHERE trim(customer_id, ' ') <> ''
    GROUP BY ALL
)
SELECT *,
    ((SELECT max(order_day) FROM dated) - last_date)::INTEGER AS recency_days,
    CASE WHEN total_spend IS NOT NULL
        THEN rank() OVER (ORDER BY total_spend DESC NULLS LAST) END AS spend_rank
FROM customers
