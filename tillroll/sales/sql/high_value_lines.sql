-- The Technology lines of the West region above 500.
SELECT row_id, order_id, customer_name, sales, profit
FROM order_lines
WHERE region = 'West' AND category = 'Technology' AND sales > 500
