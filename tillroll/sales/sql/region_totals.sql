-- Line count and revenue of the West region.
SELECT count(*) AS west_region_count, round(sum(sales), 2)::DOUBLE AS west_region_sales
FROM order_lines
WHERE region = 'West'
