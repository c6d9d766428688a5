-- Row count and checksum of each of the 19 reports.
WITH dated AS (
    SELECT *,
        CASE WHEN regexp_matches(order_date, '^\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(left(order_date, 10) AS DATE) END AS order_day
    FROM order_lines
), revenues (report_no, total_sales) AS (
    SELECT 9, round(sum(sales), 2) FROM dated GROUP BY category
    UNION ALL SELECT 10, round(sum(sales), 2) FROM dated GROUP BY region
    UNION ALL SELECT 11, round(sum(sales), 2) FROM dated GROUP BY category, sub_category
    UNION ALL (
        SELECT 12, round(sum(sales), 2) AS total FROM dated
        GROUP BY product_id, product_name, category ORDER BY total DESC NULLS LAST LIMIT 10
    )
    UNION ALL SELECT 15, round(sum(sales), 2) FROM dated GROUP BY date_trunc('month', order_day)
), other_rows (report_no) AS (
    SELECT unnest([1, 3, 4, 5, 6, 7, 18, 19])
    UNION ALL (SELECT 2 FROM dated LIMIT 5)
    UNION ALL SELECT 8 FROM dated WHERE region = 'West' AND category = 'Technology' AND sales > 500
    UNION ALL (SELECT 13 FROM dated GROUP BY category, sub_category LIMIT 5)
    UNION ALL (SELECT 14 FROM dated GROUP BY category, sub_category LIMIT 5)
    UNION ALL (SELECT 16 FROM dated GROUP BY customer_id, customer_name, segment LIMIT 10)
    UNION ALL (SELECT 17 FROM dated GROUP BY order_id, product_id HAVING count(*) > 1 LIMIT 10)
), written AS (
    SELECT report_no, count(*) AS row_count, sum(total_sales)::DOUBLE AS sales_checksum
    FROM (SELECT * FROM revenues UNION ALL BY NAME SELECT * FROM other_rows)
    GROUP BY ALL
), reports AS (
    SELECT generate_subscripts(names, 1)::INTEGER AS report_no, unnest(names) AS report
    FROM (SELECT [
        'record_count', 'sample_rows', 'dimension_cardinalities', 'region_totals',
        'category_totals', 'period_totals', 'high_value_totals', 'high_value_lines',
        'category_summary', 'region_margin', 'subcategory_summary', 'top_products',
        'top_subcategories', 'bottom_subcategories', 'monthly_trend', 'top_customers',
        'duplicate_lines', 'completeness_audit', 'validity_audit'
    ] AS names)
)
SELECT report_no, report, coalesce(row_count, 0) AS row_count, sales_checksum
FROM reports LEFT JOIN written USING (report_no)
