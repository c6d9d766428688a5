"""Data drift metrics between a new batch of products and the stored listings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import nan_to_null
from tillroll.functions.money import safe_divide
from tillroll.operators.ranking import partition_by_range
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import small_table

_TEXTS = ("title", "category")
_NUMBERS = ("rating", "ratings_count", "initial_price")
_COMPARED_COLUMNS = (*_TEXTS, *_NUMBERS)
_SIDES = ("base", "new")


def catalog_drift(base_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute both missing-value rates, `unseen_values` and `distance` for each product column.

    The distance is computed exactly over non-missing values and ranges from 0 to 1. It is the
    Kolmogorov-Smirnov statistic for numeric columns and the total variation distance for strings.
    """
    counts = materialize(
        _unpivot_values(base_df, "base")
        .unionByName(_unpivot_values(new_df, "new"))
        .groupBy("column_name", *_COMPARED_COLUMNS)
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in _SIDES))
    )
    has_value = reduce(
        lambda a, b: a | b, (F.col(name).isNotNull() for name in _COMPARED_COLUMNS)
    )

    def sum_if(side: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(side)).otherwise(0))

    # One row per compared column.
    totals = counts.groupBy("column_name").agg(
        *(
            safe_divide(sum_if(s, ~has_value), F.sum(s)).alias(f"{s}_missing_share")
            for s in _SIDES
        ),
        F.count_if(has_value & (F.col("base") == 0)).alias("unseen_values"),
        *(
            sum_if(s, has_value).cast("decimal(18,0)").alias(f"{s}_known")
            for s in _SIDES
        ),
    )
    # Compare proportions over a common denominator so that their sums stay exact.
    diff = F.col("base") * F.col("new_known") - F.col("new") * F.col("base_known")
    diffs = (
        counts.filter(has_value)
        .join(F.broadcast(totals), "column_name")
        .withColumn("gap", diff)
    )
    is_text = F.col("column_name").isin(*_TEXTS)
    half_l1_norm = F.sum(F.abs("gap")).cast("double") / 2
    variation = diffs.filter(is_text).groupBy("column_name").agg(half_l1_norm)
    return (
        small_table(base_df.sparkSession, zip(_COMPARED_COLUMNS), "column_name string")
        .join(totals, "column_name", "left")
        .join(
            _max_cumulative_difference(diffs.filter(~is_text)).union(variation),
            "column_name",
            "left",
        )
        .withColumn(
            "distance",
            safe_divide(F.col("gap"), F.col("base_known") * F.col("new_known")),
        )
        .drop("gap", "base_known", "new_known")
        .fillna(0, "unseen_values")
    )


def _unpivot_values(df: DataFrame, side: str) -> DataFrame:
    """Unpivot to one row per field, leaving each value in its own column to preserve its type."""
    values = (
        F.when(F.col("column_name") == name, nan_to_null(df, name)).alias(name)
        for name in _COMPARED_COLUMNS
    )
    return df.withColumn(
        "column_name", F.explode(F.lit(list(_COMPARED_COLUMNS)))
    ).select(F.lit(side).alias("side"), "column_name", *values)


def _max_cumulative_difference(diffs: DataFrame) -> DataFrame:
    """Return the maximum absolute cumulative difference per column.

    The minimum and maximum running sums are computed within each range partition, then offset
    by the total of the preceding partitions.
    """
    range_window = Window.partitionBy("column_name", "_range").orderBy(*_NUMBERS)
    range_stats = (
        partition_by_range(diffs, [F.col(name) for name in ("column_name", *_NUMBERS)])
        .withColumn("running", F.sum("gap").over(range_window))
        .groupBy("column_name", "_range")
        .agg(
            F.sum("gap").alias("net"),
            F.min("running").alias("low"),
            F.max("running").alias("high"),
        )
    )
    offset = F.sum("net").over(
        Window.partitionBy("column_name").orderBy("_range")
    ) - F.col("net")
    return (
        range_stats.withColumn(
            "gap", F.greatest(-offset - F.col("low"), offset + F.col("high"))
        )
        .groupBy("column_name")
        .agg(F.max("gap").cast("double").alias("gap"))
    )
