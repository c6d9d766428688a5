-- The lines that fail any of the nine checks.
SELECT row_id, order_id, order_date, customer_id, product_id, sales, quantity, profit,
    concat_ws(',',
        CASE WHEN row_id IS NULL THEN 'null_row_ids' END,
        CASE WHEN coalesce(order_id, '') = '' THEN 'empty_order_ids' END,
        CASE WHEN coalesce(order_date, '') = '' THEN 'empty_order_dates' END,
        CASE WHEN coalesce(customer_id, '') = '' THEN 'empty_customer_ids' END,
        CASE WHEN coalesce(product_id, '') = '' THEN 'empty_product_ids' END,
        CASE WHEN sales IS NULL THEN 'null_sales' END,
        CASE WHEN profit IS NULL THEN 'null_profits' END,
        CASE WHEN sales <= 0 THEN 'zero_or_negative_sales' END,
        CASE WHEN quantity <= 0 THEN 'zero_or_negative_quantity' END
    ) AS failed_checks
FROM order_lines
WHERE failed_checks <> ''
