"""Run each streaming job over all available data in a directory and return its final table.

Each run writes to a new directory under `spark.checkpoint.dir`. Tests compare each job's result
with the equivalent batch query in `sql/<name>.sql`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import tables
from tillroll.sources.scratch import new_folder
from tillroll.streaming import category_changes, order_lines, products
from tillroll.streaming.runtime import read_stream


def stream_high_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Technology order lines in the West region with sales above 500."""
    lines = _read_table_stream(spark, data_dir, "order_lines")
    output = new_folder(spark, "high-value")
    return order_lines.stream_high_value_lines(lines, output).wait()


def stream_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the nine data quality checks per load day."""
    lines = _read_table_stream(spark, data_dir, "order_lines")
    output = new_folder(spark, "daily-audit")
    return order_lines.stream_quality_audit(lines, output).wait()


def stream_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (order, product) pairs that appear on more than one line."""
    lines = _read_table_stream(spark, data_dir, "order_lines")
    output = new_folder(spark, "repeated-pairs")
    return order_lines.stream_duplicate_lines(lines, output).wait()


def stream_daily_region_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and margin per day and region, excluding lines more than a week late."""
    lines = _read_table_stream(spark, data_dir, "order_lines")
    output = new_folder(spark, "daily-margin")
    return order_lines.stream_daily_region_margin(lines, output).wait()


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    lines = _read_table_stream(spark, data_dir, "order_lines")
    output = new_folder(spark, "top-products")
    return order_lines.stream_top_products(lines, output).wait()


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and the distinct order count per month."""
    lines = _read_table_stream(spark, data_dir, "order_lines")
    output = new_folder(spark, "monthly-trend")
    return order_lines.stream_monthly_trend(lines, output).wait()


def stream_clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the premium catalog built from the product updates."""
    updates = _read_table_stream(spark, data_dir, "product_updates")
    output = new_folder(spark, "catalog")
    listings = tables.product_listings(spark, data_dir)
    return products.stream_clean_products(updates, listings, output).wait()


def stream_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category report after applying all corrections and cancellations."""
    changes = _read_table_stream(spark, data_dir, "order_line_changes")
    lines = tables.order_lines(spark, data_dir)
    output = new_folder(spark, "categories")
    return category_changes.stream_category_changes(changes, lines, output).wait()


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, tables.table_path(data_dir, table), table)
