-- Failures of the nine checks per day of arrival.
SELECT loaded_at::DATE AS load_day,
    count(*) AS total_records,
    count_if(row_id IS NULL)::BIGINT AS null_row_ids,
    count_if(coalesce(order_id, '') = '')::BIGINT AS empty_order_ids,
    count_if(coalesce(order_date, '') = '')::BIGINT AS empty_order_dates,
    count_if(coalesce(customer_id, '') = '')::BIGINT AS empty_customer_ids,
    count_if(coalesce(product_id, '') = '')::BIGINT AS empty_product_ids,
    count_if(sales IS NULL)::BIGINT AS null_sales,
    count_if(profit IS NULL)::BIGINT AS null_profits,
    count_if((sales <= 0) IS TRUE)::BIGINT AS zero_or_negative_sales,
    count_if((quantity <= 0) IS TRUE)::BIGINT AS zero_or_negative_quantity
FROM order_lines
GROUP BY ALL
