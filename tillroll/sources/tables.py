"""Read and write Parquet tables by path or by name."""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.schemas import SALES_SCHEMA, TABLE_SCHEMAS, conform_to_schema
from tillroll.sources.filesystem import StoragePath


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its schema from `schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the denormalised sales table: one row per delivered order line."""
    return read_table(spark, data_dir, "order_lines")


def product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw catalogue: one row per product listing, with source order in `src_order`."""
    return read_table(spark, data_dir, "product_listings")


def table_scan(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a table or view as order lines, validating the 15 sales columns and their types."""
    return conform_to_schema(spark.table(table_name), SALES_SCHEMA)


def temporary_view(spark: SparkSession, path: str) -> str:
    """Register the Parquet table at `path` as a temp view and return its deterministic name."""
    view_name = f"table_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    spark.read.parquet(path).createOrReplaceTempView(view_name)
    return view_name


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet, overwriting any previous output, and read it back."""
    StoragePath(df.sparkSession, path).require_only("part-")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(
    spark: SparkSession, table_name: str, path: str, schema: StructType
) -> None:
    """Create or replace the external table `table_name` over the Parquet folder `path`."""
    if spark.catalog.tableExists(table_name):
        # Dropping a managed table would delete its files.
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table_name})
    spark.catalog.createTable(
        table_name, StoragePath(spark, path).qualified(), "parquet", schema
    )


def small_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
