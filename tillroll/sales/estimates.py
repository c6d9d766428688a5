"""Approximate aggregations using mergeable sketches: one scan, shuffling only bounded sketches."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import is_not_blank
from tillroll.functions.dates import order_month
from tillroll.operators.missing import fill_constant
from tillroll.sales.amounts import AMOUNTS
from tillroll.sales.reports import DIMENSIONS
from tillroll.schemas import MONEY

# 2**14 HyperLogLog registers: a standard error of 0.8% in 16 KB.
_HLL_LOG_SIZE = 14
# KLL sketch size: rank error is within 0.02% with 99% confidence.
_KLL_SIZE = 16_384
# Items tracked by the frequent-items sketch: count error is at most 0.05% of all lines.
_TRACKED_PRODUCTS = 6_000
# Merge sketches in two stages so that no single task reads a sketch from every input partition.
_MERGE_GROUPS = 256
_AMOUNT_UNIT = Decimal(1).scaleb(-MONEY.scale)


def approx_dimension_cardinalities(lines: DataFrame) -> DataFrame:
    """Estimate `reports.dimension_cardinalities` with a relative error well under 5%."""
    sketches = lines.groupBy(_merge_group()).agg(
        *(_distinct_sketch(column).alias(name) for name, column in DIMENSIONS.items())
    )
    return sketches.agg(*(_distinct_estimate(name).alias(name) for name in DIMENSIONS))


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build monthly line counts and HLL sketches to store for `approx_period_orders`.

    Undated lines are excluded. Sketches from later batches can be appended, even for existing
    months.
    """
    return (
        lines.groupBy(order_month().alias("order_month"))
        .agg(
            F.count("*").alias("order_line_count"),
            _distinct_sketch("order_id").alias("orders"),
            _distinct_sketch("customer_id").alias("customers"),
        )
        .filter(F.col("order_month").isNotNull())
    )


def approx_period_orders(sketches: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders and customers per month, per year and for 'all'."""
    periods = F.array("order_month", F.substring("order_month", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("order_line_count").alias("order_line_count"),
            _distinct_estimate("orders").alias("unique_orders"),
            _distinct_estimate("customers").alias("unique_customers"),
        )
    )


def approx_sales_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate sales and profit percentiles per category. Each estimate is an observed value."""
    amounts = lines.unpivot("category", list(AMOUNTS), "measure", "amount")
    keys = ["category", "measure"]
    sketches = _amount_sketches(amounts, "amount", keys)
    estimates = [
        F.struct(
            F.lit(p).alias("percentile"), _amount_at_rank(p / 100).alias("estimate")
        )
        for p in percentiles
    ]
    return sketches.select(*keys, "value_count", F.inline(F.array(*estimates))).select(
        *keys, "percentile", "value_count", "estimate"
    )


def approx_fill_median(lines: DataFrame, column: str = "profit") -> DataFrame:
    """Impute nulls in `column` with its approximate median (rank error within 0.1%).

    Returns all rows, with an added `<column>_missing` flag.
    """
    sketch = _amount_sketches(lines, column, [])
    median = sketch.select(
        F.when(F.col("value_count") > 0, _amount_at_rank(0.5))
    ).first()[0]
    flagged = lines.withColumn(f"{column}_missing", F.col(column).isNull())
    return fill_constant(flagged, column, median)


def approx_frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products appearing on at least `min_share` of lines, with estimated line counts.

    There are no false negatives, but products up to 0.001 below the threshold may be included.
    """
    share_cutoff = min_share - 0.0005
    if share_cutoff < 0.0005:
        raise ValueError("min_share must be at least 0.001")
    max_items = math.ceil(1 / share_cutoff)
    partial_sketch = F.expr(f"approx_top_k_accumulate(product_id, {_TRACKED_PRODUCTS})")
    top_k = F.expr(f"approx_top_k_estimate(approx_top_k_combine(part), {max_items})")
    return (
        lines.filter(is_not_blank("product_id"))
        .groupBy(_merge_group())
        .agg(partial_sketch.alias("part"), F.count("*").alias("lines"))
        # Group by a constant: a global aggregate fails when there are no sketches to combine.
        .groupBy(F.lit(True))
        .agg(top_k.alias("top"), F.sum("lines").alias("total_lines"))
        .select(F.inline("top").alias("product_id", "estimated_lines"), "total_lines")
        .filter(F.col("estimated_lines") >= share_cutoff * F.col("total_lines"))
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")


def _distinct_sketch(column: str) -> Column:
    # Hash values first because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_LOG_SIZE
    )


def _distinct_estimate(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def _amount_sketches(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Compute `value_count` and a KLL `sketch` per group, scaling amounts losslessly to longs."""
    scaled = (F.col(column) * int(1 / _AMOUNT_UNIT)).cast("long")
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, _merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(scaled, _KLL_SIZE).alias("part"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("value_count"),
            F.kll_merge_agg_bigint("part").alias("sketch"),
        )
    )


def _amount_at_rank(rank: float) -> Column:
    scaled = F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
    return (scaled * F.lit(_AMOUNT_UNIT)).cast(MONEY)
