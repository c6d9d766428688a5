"""Ingestion jobs for order lines: parsing a text export and quarantining invalid rows.

Each job reads its input once and writes valid and invalid rows in one commit, as two partitions of
the same folder. A rerun overwrites both, so no row is duplicated or lost.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.columns import is_not_blank
from tillroll.functions.parsing import parse
from tillroll.sales.quality import failed_checks, full_audit
from tillroll.schemas import SALES_SCHEMA, SALES_COLUMNS, SchemaError, require_columns
from tillroll.sources.filesystem import StoragePath
from tillroll.sources.tables import publish_table

log = logging.getLogger(__name__)

_NUMERIC_FIELDS = [
    field for field in SALES_SCHEMA if not isinstance(field.dataType, StringType)
]


class LoadResult(NamedTuple):
    table: DataFrame
    quarantine: DataFrame


class AuditResult(NamedTuple):
    passing: DataFrame
    quarantine: DataFrame
    failures: dict[str, int]


def load_sales_table(raw_df: DataFrame, table_name: str, folder: str) -> LoadResult:
    """Parse the numeric columns of an all-string order line export and publish it as `table_name`.

    Numeric values are trimmed and blanks become null. A row with an unparseable number is
    quarantined in full, with its `original` text and its `offending_columns`. String columns and
    extra columns, such as line numbers, pass through unchanged.
    """
    require_columns(raw_df.columns, SALES_COLUMNS)
    parsed_df = raw_df.withColumn("original", F.struct(*raw_df.columns)).withColumns(
        {
            field.name: parse(F.trim(field.name), field.dataType)
            for field in _NUMERIC_FIELDS
        }
        | {
            f"_given_{field.name}": is_not_blank(field.name)
            for field in _NUMERIC_FIELDS
        }
    )
    parse_errors = (
        F.when(F.col(f"_given_{field.name}") & F.col(field.name).isNull(), field.name)
        for field in _NUMERIC_FIELDS
    )
    checked_df = parsed_df.withColumn(
        "offending_columns", F.concat_ws(",", *parse_errors)
    )
    is_invalid = F.col("offending_columns") != ""
    output_df = checked_df.select(
        *raw_df.columns,
        "offending_columns",
        F.when(is_invalid, F.col("original")).alias("original"),
    )
    passed_path, quarantine_path = _write_by_status(output_df, is_invalid, folder)

    spark = raw_df.sparkSession
    publish_table(
        spark, table_name, passed_path, output_df.select(*raw_df.columns).schema
    )
    quarantine = spark.read.schema(output_df.schema).parquet(quarantine_path)
    return LoadResult(
        spark.table(table_name), quarantine.select("original.*", "offending_columns")
    )


def quarantine_bad_lines(lines: DataFrame, folder: str) -> AuditResult:
    """Run the nine quality checks and quarantine failing lines in full, with their `failed_checks`."""
    require_columns(lines.columns, SALES_COLUMNS)
    checked_df = lines.withColumn("failed_checks", failed_checks())
    passed_path, quarantine_path = _write_by_status(
        checked_df, F.col("failed_checks") != "", folder
    )

    spark = lines.sparkSession
    quarantine = spark.read.schema(checked_df.schema).parquet(quarantine_path)
    failure_counts = {
        name: count or 0
        for name, count in full_audit(quarantine).first().asDict().items()
    }
    log.info("failures per check: %s", failure_counts)
    return AuditResult(
        spark.read.schema(lines.schema).parquet(passed_path), quarantine, failure_counts
    )


def _write_by_status(df: DataFrame, is_invalid: Column, folder: str) -> tuple[str, str]:
    """Write the partitions `status=passed` and `status=quarantined`, and return their paths."""
    if "status" in df.columns:
        raise SchemaError(
            "the input has a column 'status', which the output needs for itself"
        )
    root = StoragePath(df.sparkSession, folder)
    root.require_only("status=")
    status = F.when(is_invalid, "quarantined").otherwise("passed")
    writer = df.withColumn("status", status).write.partitionBy("status")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)

    # Spark does not write empty partitions, but both paths must be readable.
    passed_path = root / "status=passed"
    quarantine_path = root / "status=quarantined"
    for partition in (passed_path, quarantine_path):
        (partition / "_SUCCESS").touch()
    return str(passed_path), str(quarantine_path)
