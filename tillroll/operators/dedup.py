"""Duplicate counting and deduplication by key. Null keys are treated as equal.

Uses aggregations rather than windows, so each task shuffles one row per key, even for hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with `duplicate_rows`, the number of rows beyond the first for each key."""
    key_counts = df.groupBy(*map(named, keys)).agg(F.count("*").alias("_rows"))
    return key_counts.agg(
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("duplicate_rows")
    )


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by`. Supports streaming DataFrames."""
    return _dedup_by_key(df, keys, order_by, F.min)


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, ordered by `order_by` with nulls first."""
    return _dedup_by_key(df, keys, order_by, F.max)


def _dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    # Structs compare field by field, so the other columns act only as deterministic tie-breakers.
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    row = F.struct(*map(named, [*order_by, *other_columns]))
    deduplicated = df.groupBy(*map(named, keys)).agg(agg_func(row).alias("_row"))
    return deduplicated.select(
        *(
            named(name) if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        )
    )
