"""Queries that run each batch job end to end on the tables in a data folder.

Each run writes to a new folder under `spark.checkpoint.dir` and returns its output. Where the
result can be expressed in SQL, the tests compare it with the reference query in `sql/<name>.sql`.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    catalog_updates,
    report_pack,
    sales_loading,
    sales_splitting,
    sales_updates,
)
from tillroll.plans.catalog_history import merge_into_history, store_history
from tillroll.schemas import CATALOG_FILE_SCHEMA, TABLE_SCHEMAS
from tillroll.sources import csv_input, csv_output
from tillroll.sources.scratch import new_folder
from tillroll.sources.tables import (
    order_lines,
    product_listings,
    publish_table,
    read_table,
    table_path,
)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings to CSV in source order and read them back."""
    listings = product_listings(spark, data_dir)
    target = new_folder(spark, "export")
    csv_output.csv_sink(listings, target, order_by=["src_order"])
    return csv_output.read_export(spark, target, listings.schema)


def append_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored premium catalogue after inserting new products from the updates."""
    folder = new_folder(spark, "premium-catalog")
    catalog_updates.store_premium_catalog(product_listings(spark, data_dir), folder)
    return catalog_updates.append_new_products(
        _read_product_updates(spark, data_dir), folder
    )


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the updates and return each product's current row with its change type."""
    folder = new_folder(spark, "current-catalog")
    catalog_updates.store_current_catalog(product_listings(spark, data_dir), folder)
    return catalog_updates.upsert_catalog(
        _read_product_updates(spark, data_dir), folder
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product with its validity period (SCD Type 2)."""
    folder = new_folder(spark, "catalog-history")
    store_history(product_listings(spark, data_dir), folder)
    return merge_into_history(_read_product_updates(spark, data_dir), folder)


def split_sales_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the order lines into customer, product and line tables, then rejoin them."""
    lines = order_lines(spark, data_dir)
    output_dir = new_folder(spark, "split-sales")
    return sales_splitting.split_sales_tables(lines, output_dir)


def load_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parseable rows of the text export into a typed table and read it back."""
    return _load_sales_export(spark, data_dir).table


def unreadable_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text export and return the quarantined rows with their unparseable columns."""
    return _load_sales_export(spark, data_dir).quarantine


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that fail any of the nine quality checks, with the checked values."""
    folder = new_folder(spark, "audited-lines")
    audit = sales_loading.quarantine_bad_lines(order_lines(spark, data_dir), folder)
    id_columns = ("row_id", "order_id", "order_date", "customer_id", "product_id")
    return audit.quarantine.select(
        *id_columns, "sales", "quantity", "profit", "failed_checks"
    )


def merge_sales_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored sales table and return the result."""
    folder = new_folder(spark, "sales")
    sales_updates.store_sales(order_lines(spark, data_dir), folder)
    return sales_updates.merge_sales_changes(
        _read_line_changes(spark, data_dir), folder
    )


def refresh_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly trend after recomputing the months affected by the change feed."""
    lines = order_lines(spark, data_dir)
    folder = new_folder(spark, "monthly-trend")
    sales_updates.store_monthly_trend(lines, folder)
    return sales_updates.refresh_monthly_trend(
        _read_line_changes(spark, data_dir), folder
    )


def sales_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 19 reports and return the row count and checksum of each."""
    table_name = f"order_lines_{uuid.uuid4().hex}"
    publish_table(
        spark,
        table_name,
        table_path(data_dir, "order_lines"),
        TABLE_SCHEMAS["order_lines"],
    )
    return report_pack.sales_report_pack(
        spark, table_name, new_folder(spark, "reports")
    )


def _load_sales_export(spark: SparkSession, data_dir: str) -> sales_loading.LoadResult:
    raw_df = spark.read.parquet(table_path(data_dir, "order_line_staging"))
    table_name = f"loaded_sales_{uuid.uuid4().hex}"
    return sales_loading.load_sales_table(
        raw_df, table_name, new_folder(spark, "loaded-sales")
    )


def _read_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_updates")


def _read_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_line_changes")
