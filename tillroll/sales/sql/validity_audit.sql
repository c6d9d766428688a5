-- Lines with zero or negative revenue or quantity.
SELECT count_if((sales <= 0) IS TRUE)::BIGINT AS zero_or_negative_sales,
    count_if((quantity <= 0) IS TRUE)::BIGINT AS zero_or_negative_quantity
FROM order_lines
