-- The lines over three interquartile ranges beyond the quartiles of their sub-category.
WITH ranked AS (
    SELECT row_id, order_id, category, sub_category, sales,
        row_number() OVER (PARTITION BY category, sub_category ORDER BY sales) AS place,
        count(*) OVER (PARTITION BY category, sub_category) AS n
    FROM order_lines
    WHERE sales IS NOT NULL
), fenced AS (
    SELECT * EXCLUDE (place, n),
        max(sales) FILTER (place = ceil(n / 4)) OVER peers AS q1,
        max(sales) FILTER (place = ceil(3 * n / 4)) OVER peers AS q3
    FROM ranked
    WINDOW peers AS (PARTITION BY category, sub_category)
)
SELECT *,
    CASE WHEN sales > q3 + 3 * (q3::DECIMAL(24, 4) - q1) THEN 'high'
        WHEN sales < q1 - 3 * (q3::DECIMAL(24, 4) - q1) THEN 'low' END AS side
FROM fenced
WHERE side IS NOT NULL
