"""Run the sales reports with default parameters on the `order_lines` table in a data directory.

Queries expressible in SQL are tested against a reference implementation in `sql/<name>.sql`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sales import (
    amounts,
    baskets,
    customers,
    estimates,
    products,
    profitability,
    quality,
    reports,
    trends,
)
from tillroll.sources import tables
from tillroll.sources.scratch import new_folder
from tillroll.sources.tables import order_lines


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order lines by table name and validate them against the 15-column sales schema."""
    view_name = tables.temporary_view(spark, tables.table_path(data_dir, "order_lines"))
    return tables.table_scan(spark, view_name)


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines."""
    return reports.record_count(order_lines(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary order lines."""
    return reports.sample_rows(order_lines(spark, data_dir))


def dimension_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct categories, sub-categories, regions, customers and products exactly."""
    return reports.dimension_cardinalities(order_lines(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count and revenue for the West region."""
    return reports.region_totals(order_lines(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, revenue and mean profit for the Technology category."""
    return reports.category_totals(order_lines(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count and revenue for 2017."""
    return reports.period_totals(order_lines(spark, data_dir))


def high_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and revenue for lines with sales above 1000."""
    return reports.high_value_totals(order_lines(spark, data_dir))


def high_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Technology lines in the West region with sales above 500, highest first."""
    return reports.high_value_lines(order_lines(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, revenue, profit and mean discount per category."""
    return reports.category_summary(order_lines(spark, data_dir))


def region_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and margin per region."""
    return reports.region_margin(order_lines(spark, data_dir))


def subcategory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit and units per sub-category."""
    return reports.subcategory_summary(order_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return reports.top_products(order_lines(spark, data_dir))


def top_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most profitable sub-categories."""
    return reports.top_subcategories(order_lines(spark, data_dir))


def bottom_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five least profitable sub-categories."""
    return reports.bottom_subcategories(order_lines(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, profit and distinct order count per month."""
    return reports.monthly_trend(order_lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend."""
    return reports.top_customers(order_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated (order, product) pairs."""
    return quality.duplicate_lines(order_lines(spark, data_dir))


def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or empty values per critical column."""
    return quality.completeness_audit(order_lines(spark, data_dir))


def validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with zero or negative revenue or quantity."""
    return quality.validity_audit(order_lines(spark, data_dir))


def drop_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, recording each line's earliest load time and occurrence count."""
    return quality.drop_redelivered_lines(order_lines(spark, data_dir))


def sales_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare line counts and revenue per region before and after cleaning."""
    return quality.sales_cleaning_impact(order_lines(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids with conflicting names, segments or categories."""
    return quality.label_conflicts(order_lines(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date revenue per category, with growth rates."""
    return trends.monthly_growth(order_lines(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by region, category and year, with all subtotals."""
    return trends.sales_cube(order_lines(spark, data_dir))


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin and loss-making line count per category and discount level."""
    return profitability.discount_profitability(order_lines(spark, data_dir))


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress margin on discount per sub-category and compute the break-even discount."""
    return profitability.discount_margin_fit(order_lines(spark, data_dir))


def loss_making_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss-making products in the five least profitable sub-categories."""
    return profitability.loss_making_products(order_lines(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size, value and profit per order."""
    return customers.order_totals(order_lines(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend, profit, order count, recency and rank per customer."""
    return customers.customer_summary(order_lines(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by month of first purchase."""
    return customers.customer_cohorts(order_lines(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per region."""
    return products.top_products_per_region(order_lines(spark, data_dir))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with their cumulative revenue share."""
    return products.product_revenue_concentration(order_lines(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product ids that are linked by shared names."""
    return products.product_identity_groups(order_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.products_bought_together(order_lines(spark, data_dir))


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sub-category itemsets with a support of at least 0.1% and at least five orders."""
    return baskets.frequent_subcategory_sets(order_lines(spark, data_dir))


def fill_median_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit for every line, imputing nulls with the exact median."""
    imputed = amounts.fill_median_amounts(order_lines(spark, data_dir))
    return imputed.select(
        "row_id", "sales", "profit", "sales_missing", "profit_missing"
    )


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose revenue is an outlier within their sub-category."""
    return amounts.sales_outliers(order_lines(spark, data_dir))


def stratified_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 100 lines per region and category."""
    return amounts.stratified_line_sample(order_lines(spark, data_dir))


def approx_dimension_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of the five dimensions."""
    return estimates.approx_dimension_cardinalities(order_lines(spark, data_dir))


def approx_period_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per month, year and overall from stored sketches."""
    sketches = estimates.monthly_sketches(order_lines(spark, data_dir))
    stored_sketches = tables.write_table(
        sketches, new_folder(spark, "monthly-sketches")
    )
    return estimates.approx_period_orders(stored_sketches)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales and profit percentiles per category."""
    return estimates.approx_sales_quantiles(order_lines(spark, data_dir))


def approx_fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the lines with missing profit, imputed with the approximate median."""
    imputed = estimates.approx_fill_median(order_lines(spark, data_dir))
    return imputed.filter("profit_missing").select(
        "row_id", "order_id", "product_id", "profit"
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products appearing on at least 0.5% of lines, with estimated counts."""
    return estimates.approx_frequent_products(order_lines(spark, data_dir))
