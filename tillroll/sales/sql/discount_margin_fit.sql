-- The least-squares line of margin on discount per sub-category.
WITH fits AS (
    SELECT category, sub_category,
        count(*) AS line_count,
        if(count(DISTINCT discount) > 1, regr_slope(profit / sales, discount), NULL) AS slope,
        if(count(DISTINCT discount) > 1, regr_intercept(profit / sales, discount), NULL)
            AS intercept
    FROM order_lines
    WHERE sales > 0 AND profit IS NOT NULL AND discount BETWEEN 0 AND 1
    GROUP BY category, sub_category
)
SELECT *, CASE WHEN slope < -0.000001 THEN -intercept / slope END AS break_even_discount
FROM fits
