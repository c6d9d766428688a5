-- Null or empty values per critical column.
SELECT count_if(row_id IS NULL)::BIGINT AS null_row_ids,
    count_if(coalesce(order_id, '') = '')::BIGINT AS empty_order_ids,
    count_if(coalesce(order_date, '') = '')::BIGINT AS empty_order_dates,
    count_if(coalesce(customer_id, '') = '')::BIGINT AS empty_customer_ids,
    count_if(coalesce(product_id, '') = '')::BIGINT AS empty_product_ids,
    count_if(sales IS NULL)::BIGINT AS null_sales,
    count_if(profit IS NULL)::BIGINT AS null_profits
FROM order_lines
