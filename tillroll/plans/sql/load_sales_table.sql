-- The rows of the text export whose numbers are all readable, typed.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(row_id, ' *[+-]?\d+ *')
            THEN try_cast(row_id AS BIGINT) END AS typed_row_id,
        CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(sales AS DECIMAL(18, 4)) END AS typed_sales,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *')
            THEN try_cast(quantity AS BIGINT) END AS typed_quantity,
        CASE WHEN regexp_full_match(discount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(discount AS DECIMAL(5, 4)) END AS typed_discount,
        CASE WHEN regexp_full_match(profit, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(profit AS DECIMAL(18, 4)) END AS typed_profit
    FROM order_line_staging
), judged AS (
    SELECT *,
        concat_ws(',',
            CASE WHEN trim(row_id, ' ') <> '' AND typed_row_id IS NULL THEN 'row_id' END,
            CASE WHEN trim(sales, ' ') <> '' AND typed_sales IS NULL THEN 'sales' END,
            CASE WHEN trim(quantity, ' ') <> '' AND typed_quantity IS NULL THEN 'quantity' END,
            CASE WHEN trim(discount, ' ') <> '' AND typed_discount IS NULL THEN 'discount' END,
            CASE WHEN trim(profit, ' ') <> '' AND typed_profit IS NULL THEN 'profit' END
        ) AS offending_columns
    FROM typed
)
SELECT line_no, typed_row_id AS row_id, order_id, order_date, customer_id, customer_name, segment,
    region, product_id, product_name, category, sub_category, typed_sales AS sales,
    typed_quantity AS quantity, typed_discount AS discount, typed_profit AS profit
FROM judged
WHERE offending_columns = ''
