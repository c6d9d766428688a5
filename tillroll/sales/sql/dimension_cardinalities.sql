-- Exact distinct counts of the five dimensions.
SELECT count(DISTINCT category) AS unique_categories,
    count(DISTINCT sub_category) AS unique_sub_categories,
    count(DISTINCT region) AS unique_regions,
    count(DISTINCT customer_id) AS unique_customers,
    count(DISTINCT product_id) AS unique_products
FROM order_lines
