"""Jobs that apply change data capture (CDC) batches to the stored sales table and monthly trend.

Both track the last change applied to each id, including tombstones for deletes, so duplicate or
stale changes are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, order_month
from tillroll.operators.joins import join_on, lookup_join
from tillroll.sales.changes import (
    DELETE,
    get_latest_changes,
    filter_newer_changes,
    get_rejected_changes,
)
from tillroll.sales.reports import monthly_totals
from tillroll.schemas import SALES_SCHEMA, SALES_COLUMNS, conform_to_schema
from tillroll.sources.clustered import ClusteredTable
from tillroll.sources.scratch import materialize
from tillroll.sources.versioned import DELETED, VersionedTable

_TREND_INPUT_COLUMNS = ("row_id", "order_id", "order_date", "sales", "profit")


def sales_table(spark: SparkSession, folder: str) -> ClusteredTable:
    """Return the order lines table. `change_id` is the last change applied to a line, if any."""
    return ClusteredTable(spark, f"{folder}/lines", "row_id")


def rejects_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of rejected changes, accumulated across all merges."""
    return VersionedTable(spark, f"{folder}/rejected_changes", ["change_id"])


def store_sales(lines: DataFrame, folder: str) -> None:
    """Initialise the sales table in `folder` from order lines."""
    sales_table(lines.sparkSession, folder).replace(
        _with_null_change_id(conform_to_schema(lines, SALES_SCHEMA))
    )


def merge_sales_changes(changes: DataFrame, folder: str) -> DataFrame:
    """Merge inserts, updates and deletes into the stored sales table, and return its lines.

    The merge is copy-on-write: only files containing a changed id are rewritten, in one atomic
    commit. A failure leaves either the old or the new version, and reads are plain scans.
    """
    spark = changes.sparkSession
    table = sales_table(spark, folder)
    rejects_table(spark, folder).upsert(get_rejected_changes(changes))
    table.upsert(_get_rows_to_upsert(changes, SALES_COLUMNS, table))
    return table.read().select(*SALES_COLUMNS)


def trend_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the monthly trend table. `affected` flags the months recomputed because of changes."""
    return VersionedTable(spark, f"{folder}/months", ["order_month"])


def store_monthly_trend(lines: DataFrame, folder: str) -> None:
    """Initialise the monthly trend of order lines in `folder`, which must not already contain one.

    Its five input columns are stored alongside it, clustered by month and id.
    """
    spark = lines.sparkSession
    if trend_table(spark, folder).exists():
        raise ValueError(f"{folder} holds a monthly trend already")
    _trend_lines_table(spark, folder).replace(
        _with_month(_with_null_change_id(lines.select(*_TREND_INPUT_COLUMNS)))
    )
    trend_table(spark, folder).replace(
        monthly_totals(lines).withColumn("affected", F.lit(False))
    )


def refresh_monthly_trend(changes: DataFrame, folder: str) -> DataFrame:
    """Incrementally refresh the trend in `folder` from a batch of `changes`, and return it.

    Only the affected months are read, recomputed and replaced, and months with no remaining lines
    are deleted. The lines table is updated last, so an interrupted run can be retried safely.
    """
    spark = changes.sparkSession
    trend = trend_table(spark, folder)
    lines = _trend_lines_table(spark, folder)
    if not trend.exists():
        raise FileNotFoundError(f"no monthly trend is stored at {folder}")
    changed_rows = materialize(
        _with_month(_get_rows_to_upsert(changes, _TREND_INPUT_COLUMNS, lines))
    )
    trend.upsert(_recompute_affected_months(lines, changed_rows))
    lines.upsert(changed_rows)
    return trend.read()


def _trend_lines_table(spark: SparkSession, folder: str) -> ClusteredTable:
    return ClusteredTable(spark, f"{folder}/trend_lines", "row_id", lead=["month"])


def _with_null_change_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("change_id", F.lit(None).cast("long"))


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month", month_index(order_month()))


def _get_rows_to_upsert(
    changes: DataFrame, columns: Sequence[str], table: ClusteredTable
) -> DataFrame:
    """Return each id's latest change as an upsert row, skipping changes already applied or stale."""
    latest_changes = materialize(
        get_latest_changes(changes.select(*columns, "change_id", "op"))
    )
    existing = table.read(among=latest_changes.select("row_id"), with_deleted=True)
    newer_changes = filter_newer_changes(
        latest_changes, existing.filter(F.col("change_id").isNotNull())
    )
    return newer_changes.withColumn(DELETED, F.col("op") == DELETE).drop("op")


def _recompute_affected_months(
    lines: ClusteredTable, changed_rows: DataFrame
) -> DataFrame:
    changed_ids = changed_rows.select("row_id")
    upserts = changed_rows.filter(~F.col(DELETED)).drop(DELETED)
    affected_rows = lines.read(among=changed_ids).unionByName(upserts)
    months = materialize(
        affected_rows.select("month", order_month().alias("order_month")).distinct()
    )
    unchanged_rows = lookup_join(
        lines.read(among=months.select("month")), changed_ids, ["row_id"], "left_anti"
    )
    totals = monthly_totals(unchanged_rows.unionByName(upserts))
    return join_on(months.drop("month"), totals, ["order_month"], "left").withColumns(
        {"affected": F.lit(True), DELETED: F.col("unique_orders").isNull()}
    )
