-- The order lines after the deciding change of each row_id.
WITH deciding AS (
    SELECT *
    FROM order_line_changes
    WHERE row_id IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT * FROM order_lines ANTI JOIN deciding USING (row_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, op) FROM deciding WHERE op = 'upsert'
)
SELECT * EXCLUDE (loaded_at) FROM merged
