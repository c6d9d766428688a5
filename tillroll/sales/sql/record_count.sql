-- The number of order lines.
SELECT count(*) AS total_records
FROM order_lines
