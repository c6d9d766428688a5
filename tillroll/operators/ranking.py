"""Ranks and running totals that never sort a whole table or group in one task.

An unpartitioned window would move all rows to one task. The table-wide operators here instead
range-partition the rows, number each partition independently, and add an offset for the preceding
partitions. Only one summary row per shuffle partition is collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import safe_divide
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import small_table


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based `position`.

    Spark also applies the limit before the shuffle, so a task sends at most `k` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def cumulative_share(df: DataFrame, amount: str, tie_breaker: str) -> DataFrame:
    """Add each row's `position` by descending `amount` and its `cumulative_share` of the total.

    Amounts must not be null, and `tie_breaker` must be unique.
    """
    order_by = [F.desc(amount), F.asc(tie_breaker)]
    partitioned = partition_by_range(df, order_by)
    summaries = partitioned.groupBy("_range").agg(
        F.count("*"), F.sum(amount).alias("_sum")
    )

    offsets, rows_before, total = [], 0, 0
    for range_id, row_count, range_sum in sorted(summaries.collect()):
        offsets.append((range_id, rows_before, total))
        rows_before = rows_before + row_count
        total = total + range_sum
    sum_type = summaries.schema["_sum"].dataType.simpleString()
    ddl = f"_range int, _rows_before bigint, _sum_before {sum_type}"

    window = Window.partitionBy("_range").orderBy(*order_by)
    running_sum = F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return partitioned.join(
        F.broadcast(small_table(df.sparkSession, offsets, ddl)), "_range"
    ).select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(window)).alias("position"),
        safe_divide(F.col("_sum_before") + running_sum, F.lit(total)).alias(
            "cumulative_share"
        ),
    )


def rank_descending(
    df: DataFrame, amount: str, tie_breaker: str, name: str
) -> DataFrame:
    """Add rank column `name`: 1 plus the number of rows with a higher `amount`.

    Null amounts get a null rank. The unique `tie_breaker` does not affect the rank; it lets a large
    group of tied rows span several partitions.
    """
    partitioned = partition_by_range(df, [F.desc(amount), F.asc(tie_breaker)])
    tie_counts = partitioned.groupBy("_range", amount).agg(
        F.count(amount).alias("_rows")
    )
    summaries = tie_counts.groupBy("_range").agg(
        F.sum("_rows"), F.min(amount), F.min_by("_rows", amount)
    )

    # Ties on the lowest amount so far may continue into the next partition, so carry its rank over.
    offsets = []
    rows_before = 0
    boundary_amount = None
    boundary_rank = None
    for range_id, row_count, min_amount, rows_at_min in sorted(summaries.collect()):
        offsets.append((range_id, rows_before, boundary_amount, boundary_rank))
        rows_before += row_count
        if row_count and min_amount != boundary_amount:
            boundary_amount = min_amount
            boundary_rank = rows_before - rows_at_min + 1
    amount_type = df.schema[amount].dataType.simpleString()
    ddl = f"_range int, _rows_before bigint, _open_amount {amount_type}, _open_rank bigint"

    local_rank = F.rank().over(Window.partitionBy("_range").orderBy(F.desc(amount)))
    rank = F.when(F.col(amount) == F.col("_open_amount"), F.col("_open_rank")).when(
        F.col(amount).isNotNull(), F.col("_rows_before") + local_rank
    )
    return partitioned.join(
        F.broadcast(small_table(df.sparkSession, offsets, ddl)), "_range"
    ).select(*df.columns, rank.alias(name))


def with_lag_and_lead(df: DataFrame, key: str, order_by: str, value: str) -> DataFrame:
    """Add each row's `position` per `key`, and the lag (`previous`) and lead (`following`) of `value`.

    `order_by` must be unique within a key, and nulls sort first. A hot key spans several range
    partitions, which exchange only their row counts and boundary values.
    """
    partitioned = partition_by_range(df, [F.col(key), F.col(order_by)])
    key_window = Window.partitionBy(key).orderBy("_range")
    boundaries = materialize(
        partitioned.groupBy(key, "_range")
        .agg(
            F.count("*").alias("rows"),
            F.min(F.struct(order_by, F.col(value).alias("_value")))["_value"].alias(
                "first"
            ),
            F.max(F.struct(order_by, F.col(value).alias("_value")))["_value"].alias(
                "last"
            ),
        )
        .select(
            key,
            "_range",
            (F.sum("rows").over(key_window) - F.col("rows")).alias("_rows_before"),
            F.lag("last").over(key_window).alias("_before"),
            F.lead("first").over(key_window).alias("_after"),
        )
        .filter((F.col("_rows_before") > 0) | F.col("_after").isNotNull())
    )
    local_window = Window.partitionBy(key, "_range").orderBy(order_by)
    row_number = F.row_number().over(local_window)
    is_last = F.lead("_range").over(local_window).isNull()
    return lookup_join(partitioned, boundaries, [key, "_range"]).select(
        *df.columns,
        (F.coalesce("_rows_before", F.lit(0)) + row_number).alias("position"),
        F.when(row_number == 1, F.col("_before"))
        .otherwise(F.lag(value).over(local_window))
        .alias("previous"),
        F.when(is_last, F.col("_after"))
        .otherwise(F.lead(value).over(local_window))
        .alias("following"),
    )


def partition_by_range(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition `df` and add the partition ID as `_range`.

    Range bounds are sampled, so the result is materialised to keep the IDs stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
