-- The ten customers who spend most.
SELECT customer_id, customer_name, segment,
    round(sum(sales), 2)::DOUBLE AS total_spend,
    round(sum(profit), 2)::DOUBLE AS total_profit,
    count(DISTINCT order_id) AS total_orders
FROM order_lines
GROUP BY ALL
ORDER BY total_spend DESC NULLS LAST,
    customer_id NULLS FIRST, customer_name NULLS FIRST, segment NULLS FIRST
LIMIT 10
