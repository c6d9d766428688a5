"""Helpers for the sales table's change feed: late-arriving lines, corrections and cancellations.

For each `row_id`, the valid change with the highest `change_id` applies, regardless of arrival
order. A delete removes all lines with that id, and an upsert replaces them with its own line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedup import dedup_keep_last

UPSERT, DELETE = "upsert", "delete"


def is_valid_change() -> Column:
    """Return whether a change has a `row_id` and a known operation. The result is never null."""
    return (
        F.col("row_id").isNotNull()
        & F.col("op").isNotNull()
        & F.col("op").isin(UPSERT, DELETE)
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each `row_id`. Also supports streaming DataFrames."""
    return dedup_keep_last(changes.filter(is_valid_change()), ["row_id"], ["change_id"])


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes, deduplicated by `change_id`, with a rejection `reason`."""
    reason = F.when(F.col("row_id").isNull(), "null_row_id").otherwise("unknown_op")
    invalid = changes.filter(~is_valid_change())
    return invalid.dropDuplicates(["change_id"]).withColumn("reason", reason)


def filter_newer_changes(
    latest_changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Keep the changes that are newer than the last change applied to their `row_id`, if any."""
    last_applied = applied_changes.select(
        "row_id", F.col("change_id").alias("applied_id")
    )
    is_newer = F.col("applied_id").isNull() | (F.col("change_id") > F.col("applied_id"))
    return (
        latest_changes.join(last_applied, "row_id", "left")
        .filter(is_newer)
        .select(*latest_changes.columns)
    )
