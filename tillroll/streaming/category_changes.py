"""Incrementally update the category report from a CDC stream of corrections and cancellations.

Streaming state holds the latest change per `row_id`, so duplicate and out-of-order changes do not
affect the result. The report is never fully recomputed. For each id in a micro-batch, its previous
contribution is subtracted from the stored totals and its new contribution is added. Files that
cannot contain those ids are skipped.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import TOTAL_TYPE, round_to_cents
from tillroll.sales.changes import UPSERT, get_latest_changes
from tillroll.sources.clustered import ClusteredTable
from tillroll.sources.scratch import materialize
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.runtime import StreamJob, commit_batches

_MEASURES = ("quantity", "sales", "profit")
_CONTRIBUTION_COLUMNS = ("row_id", "category", *_MEASURES)
# Track a non-null count per measure to distinguish a null sum (no values) from a sum of zero.
_COUNT_COLUMNS = ("lines", *(f"known_{name}" for name in _MEASURES))


def stream_category_changes(
    changes: DataFrame, lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamJob:
    """Bootstrap category totals from the static order `lines`, then apply the `changes` stream.

    `lines` is read only on the first run. Per-id contributions are stored in
    `<output_dir>/contributions`, and the report in `<output_dir>/table`.
    """
    spark = changes.sparkSession
    contributions = ClusteredTable(spark, f"{output_dir}/contributions", "row_id")
    totals = VersionedTable(spark, f"{output_dir}/table")
    if not contributions.exists():
        contributions.replace(
            lines.select(*_CONTRIBUTION_COLUMNS, F.lit(UPSERT).alias("op")), version=0
        )
    if not totals.exists():
        totals.replace(
            _build_report(_aggregate_by_category(contributions.read())), version=0
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        updates_df = batch_df.drop("change_id")
        # If the job failed between the two commits, this batch has already been upserted.
        if contributions.version() < version:
            current_df = contributions.upsert(updates_df, version)
        else:
            current_df = materialize(updates_df)
        previous_df = contributions.read(version - 1, among=current_df.select("row_id"))
        report_df = _build_report(
            totals.read(),
            _negate_totals(_aggregate_by_category(previous_df)),
            _aggregate_by_category(current_df),
        )
        totals.replace(report_df, version)

    latest_changes_df = get_latest_changes(
        changes.select("change_id", *_CONTRIBUTION_COLUMNS, "op")
    )
    query = commit_batches(latest_changes_df, totals, process_batch, output_dir, every)
    return StreamJob([query], lambda: totals.read().drop(*_COUNT_COLUMNS, *_MEASURES))


def _aggregate_by_category(contributions_df: DataFrame) -> DataFrame:
    return (
        contributions_df.filter(F.col("op") == UPSERT)
        .groupBy("category")
        .agg(
            F.count("*").alias("lines"),
            *(F.count(name).alias(f"known_{name}") for name in _MEASURES),
            *(
                F.sum(F.col(name).cast(TOTAL_TYPE)).cast(TOTAL_TYPE).alias(name)
                for name in _MEASURES
            ),
        )
    )


def _negate_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumns(
        {name: -F.col(name) for name in (*_COUNT_COLUMNS, *_MEASURES)}
    )


def _build_report(*partial_totals: DataFrame) -> DataFrame:
    """Merge partial totals into the report columns, plus unrounded totals for the next batch."""

    def sum_or_null(name: str) -> Column:
        return F.when(F.sum(f"known_{name}") > 0, F.sum(name))

    aligned_dfs = (
        df.select("category", *_COUNT_COLUMNS, *_MEASURES) for df in partial_totals
    )
    return (
        reduce(DataFrame.union, aligned_dfs)
        .groupBy("category")
        .agg(
            F.sum("lines").alias("order_line_count"),
            sum_or_null("quantity").try_cast("long").alias("total_quantity_sold"),
            round_to_cents(sum_or_null("sales")).alias("total_sales"),
            round_to_cents(sum_or_null("profit")).alias("total_profit"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *(F.sum(name).cast(TOTAL_TYPE).alias(name) for name in _MEASURES),
        )
        .filter(F.col("lines") > 0)
    )
