"""Data-quality audits of order lines: completeness, validity, duplicates and label conflicts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_empty, is_not_blank
from tillroll.functions.draws import content_hash
from tillroll.functions.money import sum_money, sum_units
from tillroll.operators.joins import build_hot_key_predicate
from tillroll.schemas import SALES_COLUMNS

# Maps each attribute that should have one value per id to its id column.
_ID_COLUMN_BY_LABEL = {
    "customer_name": "customer_id",
    "segment": "customer_id",
    "product_name": "product_id",
    "category": "product_id",
}


def completeness_checks() -> dict[str, Column]:
    """Return predicates that flag missing critical values, keyed by check name."""
    return {
        "null_row_ids": F.col("row_id").isNull(),
        "empty_order_ids": is_empty("order_id"),
        "empty_order_dates": is_empty("order_date"),
        "empty_customer_ids": is_empty("customer_id"),
        "empty_product_ids": is_empty("product_id"),
        "null_sales": F.col("sales").isNull(),
        "null_profits": F.col("profit").isNull(),
    }


def validity_checks() -> dict[str, Column]:
    """Return predicates that flag non-positive sales or quantity. Nulls are not violations."""
    return {
        f"zero_or_negative_{name}": F.col(name).isNotNull() & (F.col(name) <= 0)
        for name in ("sales", "quantity")
    }


def line_checks() -> dict[str, Column]:
    """Return all nine completeness and validity checks. The predicates never evaluate to null."""
    return completeness_checks() | validity_checks()


def failed_checks() -> Column:
    """Return the comma-separated names of a line's failed checks, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(predicate, name) for name, predicate in line_checks().items())
    )


def failure_counts(checks: dict[str, Column]) -> list[Column]:
    """Return aggregate expressions that count failures per check (null on empty input)."""
    return [
        F.sum(predicate.cast("int")).alias(name) for name, predicate in checks.items()
    ]


def completeness_audit(lines: DataFrame) -> DataFrame:
    """Return one row with the count of null or empty values in each critical column."""
    return lines.agg(*failure_counts(completeness_checks()))


def validity_audit(lines: DataFrame) -> DataFrame:
    """Return one row with the counts of non-positive sales and non-positive quantities."""
    return lines.agg(*failure_counts(validity_checks()))


def full_audit(lines: DataFrame) -> DataFrame:
    """Run the completeness and validity audits in a single scan, returning one row."""
    return lines.agg(*failure_counts(line_checks()))


def daily_audit(lines: DataFrame) -> DataFrame:
    """Run the completeness and validity audits per load date. Supports streaming input."""
    return lines.groupBy(F.col("loaded_at").cast("date").alias("load_day")).agg(
        F.count("*").alias("total_records"), *failure_counts(line_checks())
    )


def repeated_pairs(lines: DataFrame) -> DataFrame:
    """Return (order, product) pairs that appear on multiple lines. Supports streaming input."""
    return (
        lines.groupBy("order_id", "product_id")
        .agg(
            F.count("*").alias("line_occurrences"),
            sum_units("quantity").alias("total_qty_for_product"),
        )
        .filter(F.col("line_occurrences") > 1)
    )


def duplicate_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most duplicated (order, product) pairs."""
    sort_keys = (F.desc("line_occurrences"), "order_id", "product_id")
    return repeated_pairs(lines).orderBy(*sort_keys).limit(k)


def drop_redelivered_lines(
    lines: DataFrame, lines_per_task: int = 200_000
) -> DataFrame:
    """Deduplicate lines, keeping the earliest `loaded_at` and counting occurrences in `copies`.

    Lines are duplicates only if all 15 sales columns match; a shared `row_id` is not enough.

    Most lines are unique, so map-side aggregation would save little and hold each task's entire
    input in memory. Lines are first hash-partitioned into tasks of about `lines_per_task` rows,
    which does not affect the result. Only hot keys are aggregated map-side.
    `lines` is read more than once, so pass a scan or a materialized result.
    """
    if lines.isStreaming:
        return _dedup_lines(lines)
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(lines.count() / lines_per_task))
    is_hot_key = build_hot_key_predicate(lines, SALES_COLUMNS)
    if is_hot_key is None:
        return _dedup_lines(lines.repartition(num_partitions, *SALES_COLUMNS))
    repartitioned = lines.filter(~is_hot_key).repartition(
        num_partitions, *SALES_COLUMNS
    )
    return _dedup_lines(repartitioned).unionByName(
        _dedup_lines(lines.filter(is_hot_key))
    )


def _dedup_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*SALES_COLUMNS).agg(
        F.min("loaded_at").alias("loaded_at"), F.count("*").alias("copies")
    )


def sales_cleaning_impact(lines: DataFrame) -> DataFrame:
    """Compare line counts and revenue per region before and after validation and deduplication.

    Duplicates are identified by row id, amounts and a 128-bit fingerprint of all 15 columns.
    This avoids shuffling the text columns, which make up most of each row.
    """
    fingerprint = [content_hash(SALES_COLUMNS, seed) for seed in (1, 2)]
    is_valid = F.col("passes")
    copies = F.col("copies")
    return (
        lines.withColumn("passes", failed_checks() == "")
        .groupBy("region", "passes", "row_id", "sales", "profit", *fingerprint)
        .agg(F.count("*").alias("copies"))
        .groupBy("region")
        .agg(
            F.sum(copies).alias("raw_lines"),
            F.sum(F.when(is_valid, 0).otherwise(copies)).alias("failed_lines"),
            F.sum(F.when(is_valid, copies - 1).otherwise(0)).alias("repeated_lines"),
            F.count_if(is_valid).alias("clean_lines"),
            sum_money(F.col("sales") * copies).alias("raw_sales"),
            sum_money(F.when(is_valid, F.col("sales"))).alias("clean_sales"),
            sum_money(F.when(is_valid, F.col("profit"))).alias("clean_profit"),
        )
    )


def label_conflicts(lines: DataFrame) -> DataFrame:
    """Find customer and product ids with conflicting names, segments or categories.

    These ids are split across rows in the rankings. `main_value` suggests the most frequent value,
    with ties broken by the lowest value. Blank ids and values are ignored.
    """
    labels = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.col(id_column).alias("entity_id"),
            F.col(attribute).alias("value"),
        )
        for attribute, id_column in _ID_COLUMN_BY_LABEL.items()
    ]
    value_counts = (
        lines.select(F.inline(F.array(*labels)))
        .groupBy("attribute", "entity_id", "value")
        .agg(F.count("*").alias("lines"))
        .filter(is_not_blank("entity_id") & is_not_blank("value"))
    )
    return (
        value_counts.groupBy("attribute", "entity_id")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min_by("value", F.struct(-F.col("lines"), "value")).alias("main_value"),
            F.max("lines").alias("main_lines"),
            (F.sum("lines") - F.max("lines")).alias("other_lines"),
        )
        .filter(F.col("distinct_values") > 1)
    )
