-- The 15 sales columns of every order line.
SELECT row_id, order_id, order_date, customer_id, customer_name, segment, region, product_id,
    product_name, category, sub_category, sales, quantity, discount, profit
FROM order_lines
