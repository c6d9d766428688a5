-- Sales and profit with gaps filled by the exact mean of the middle two values.
WITH medians AS (
    SELECT (quantile_disc(sales, 0.5)::DECIMAL(24, 4) - quantile_disc(-sales, 0.5)) * 0.5 AS sales,
        (quantile_disc(profit, 0.5)::DECIMAL(24, 4) - quantile_disc(-profit, 0.5)) * 0.5 AS profit
    FROM order_lines
)
SELECT row_id,
    coalesce(line.sales, (SELECT sales FROM medians))::DECIMAL(19, 5) AS sales,
    coalesce(line.profit, (SELECT profit FROM medians))::DECIMAL(19, 5) AS profit,
    line.sales IS NULL AS sales_missing,
    line.profit IS NULL AS profit_missing
FROM order_lines AS line
