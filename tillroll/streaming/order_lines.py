"""Streaming reports and data quality audits over order lines.

Each job takes a stream of order lines, an output directory and an optional trigger interval
`every`. Results are independent of arrival order and micro-batch boundaries. Partial aggregation
runs before the shuffle, so a hot key (order, product or day) reaches the state store once per task.
"""

from itertools import takewhile

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillroll.functions.dates import order_day, order_month
from tillroll.functions.money import sum_money, safe_divide
from tillroll.operators.joins import join_on
from tillroll.sales import quality, reports
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import small_table
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.runtime import (
    StreamJob,
    append_rows,
    commit_batches,
    upsert_aggregate,
    read_or_empty,
)

_ORDER_SALT_BUCKETS = 256


def stream_high_value_lines(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    region: str = reports.DEFAULT_REGION,
    category: str = reports.DEFAULT_CATEGORY,
    above: float = reports.HIGH_VALUE_LINES_ABOVE,
) -> StreamJob:
    """Append order lines in the given region and category with sales above a threshold."""
    return append_rows(
        reports.select_high_value(lines, region, category, above), output, every
    )


def stream_quality_audit(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Count failures of the nine data quality checks per load day."""
    return upsert_aggregate(quality.daily_audit(lines), ["load_day"], output, every)


def stream_duplicate_lines(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Report duplicate (order, product) pairs, no matter how late the duplicate arrives."""
    return upsert_aggregate(
        quality.repeated_pairs(lines), ["order_id", "product_id"], output, every
    )


def stream_daily_region_margin(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    allowed_lateness_days: int = 7,
) -> StreamJob:
    """Maintain revenue and margin per day and region, excluding late lines.

    A line is late if its `loaded_at` is more than `allowed_lateness_days` after its order day,
    regardless of which micro-batch it falls in. Late lines only contribute to `late_lines`. Late
    and undated lines are written to `<output>/set_aside/table` with a `reason` column.
    """
    lines_with_day = lines.withColumn("order_day", order_day())
    is_late = (
        F.datediff(F.col("loaded_at").cast("date"), "order_day") > allowed_lateness_days
    )
    sales, profit = (F.when(~is_late, F.col(name)) for name in ("sales", "profit"))
    daily_totals = (
        lines_with_day.filter(F.col("order_day").isNotNull())
        .groupBy("order_day", "region")
        .agg(
            F.count_if(~is_late).alias("order_line_count"),
            F.count_if(is_late).alias("late_lines"),
            sum_money(sales).alias("total_sales"),
            sum_money(profit).alias("total_profit"),
            safe_divide(F.sum(profit), F.sum(sales)).alias("profit_margin"),
        )
    )
    reason = F.when(F.col("order_day").isNull(), "undated").when(is_late, "late")
    rejected_lines = lines_with_day.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )

    main_job = upsert_aggregate(daily_totals, ["order_day", "region"], output, every)
    rejects_job = append_rows(
        rejected_lines.drop("order_day"), f"{output}/set_aside", every
    )
    return StreamJob(main_job.queries + rejects_job.queries, main_job.result)


def stream_top_products(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    k: int = 10,
    reserve: int = 1000,
) -> StreamJob:
    """Publish the top `k` products by revenue after every micro-batch.

    Each batch ranks only its updated products against the stored candidates: the top `k` plus up to
    `reserve` runners-up. The last candidate is the cutoff, and all other products rank below it.
    `<output>/totals` is rescanned only when refunds leave fewer than `k` products above the cutoff.
    """
    spark = lines.sparkSession
    totals_stream = reports.product_totals(lines)
    totals = VersionedTable(spark, f"{output}/totals", reports.PRODUCT_KEYS)
    candidates, table = (
        VersionedTable(spark, f"{output}/{name}") for name in ("leaders", "table")
    )
    ddl = totals_stream.schema.toDDL()

    def write_batch(batch_df: DataFrame, version: int) -> None:
        # If the job stopped between commits, the earlier tables already have this version.
        is_committed = totals.version() == version
        updates = (
            materialize(batch_df) if is_committed else totals.upsert(batch_df, version)
        )
        top_rows = []
        if version > 1:
            top_rows = _merge_top_products(
                candidates.read(version - 1), updates, k + reserve
            )
        if len(top_rows) < k:
            top_rows = _take_top_products(totals.read(), k + reserve)
        if candidates.version() != version:
            candidates.replace(small_table(spark, top_rows, ddl).coalesce(1), version)
        ranked_rows = [(position, *row) for position, row in enumerate(top_rows[:k], 1)]
        table.replace(
            small_table(spark, ranked_rows, f"position int, {ddl}").coalesce(1), version
        )

    query = commit_batches(totals_stream, table, write_batch, output, every)
    return StreamJob([query], lambda: read_or_empty(table, f"position int, {ddl}"))


def stream_monthly_trend(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain revenue, profit and the exact number of distinct orders per month.

    Structured Streaming has no exact distinct count, and a set of order IDs per month would be too
    large for one task. Instead, (month, order) pairs are deduplicated in the state store and then
    counted. Deduplication runs in two stages, the first salted to spread a very large order across
    many tasks.
    """
    lines_with_month = lines.withColumn("order_month", order_month())
    keys = ["order_month", "order_id"]
    distinct_orders = (
        lines_with_month.filter(F.col("order_id").isNotNull())
        .select(*keys, (F.spark_partition_id() % _ORDER_SALT_BUCKETS).alias("salt"))
        .dropDuplicates([*keys, "salt"])
        .dropDuplicates(keys)
    )
    monthly_totals = (
        lines_with_month.select("order_month", "sales", "profit")
        .unionByName(distinct_orders, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(*reports.sales_and_profit(), F.count("order_id").alias("unique_orders"))
    )
    return upsert_aggregate(monthly_totals, ["order_month"], output, every)


def _take_top_products(totals: DataFrame, n: int, *tiebreakers: str) -> list[Row]:
    return totals.orderBy(
        F.desc("total_sales"), *reports.PRODUCT_KEYS, *tiebreakers
    ).take(n)


def _merge_top_products(
    candidates: DataFrame, updates: DataFrame, n: int
) -> list[tuple]:
    """Merge `updates` into `candidates` and return the top `n` at or above the previous cutoff."""
    reverse_order = [F.asc("total_sales"), *map(F.desc, reports.PRODUCT_KEYS)]
    cutoff = (
        candidates.orderBy(reverse_order).limit(1).withColumn("is_bound", F.lit(True))
    )
    merged = join_on(
        candidates, updates, reports.PRODUCT_KEYS, "left_anti"
    ).unionByName(updates)
    rows = _take_top_products(
        merged.withColumn("is_bound", F.lit(False)).unionByName(cutoff), n, "is_bound"
    )
    return [row[:-1] for row in takewhile(lambda row: not row.is_bound, rows)]
