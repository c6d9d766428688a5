-- The monthly trend after all changes, marking the months that lost or gained a line.
WITH deciding AS (
    SELECT *
    FROM order_line_changes
    WHERE row_id IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1
), fates AS (
    SELECT *, if(row_id IN (SELECT row_id FROM deciding), 'removed', 'kept') AS fate
    FROM order_lines
    UNION ALL
    SELECT * EXCLUDE (change_id, op), 'added' FROM deciding WHERE op = 'upsert'
), dated AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
    FROM fates
)
SELECT strftime(order_day, '%Y-%m') AS order_month,
    round(sum(sales) FILTER (fate <> 'removed'), 2)::DOUBLE AS total_sales,
    round(sum(profit) FILTER (fate <> 'removed'), 2)::DOUBLE AS total_profit,
    count(DISTINCT order_id) FILTER (fate <> 'removed') AS unique_orders,
    bool_or(fate <> 'kept') AS affected
FROM dated
GROUP BY ALL
HAVING bool_or(fate <> 'removed')
