"""Reproducible pseudo-random values.

`rand(seed)` depends on a row's partition and position, so it can change when the input is
repartitioned or a task is retried. These functions hash the seed with the row's values instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import named


def content_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a deterministic, non-null 64-bit hash of the seed and the values of `columns`."""
    values = [named(name) for name in columns]
    # xxhash64 skips nulls, so add null flags to distinguish ("a", null) from (null, "a").
    return F.xxhash64(
        F.lit(seed).cast("long"), *values, *(value.isNull() for value in values)
    )


def keyed_randint(keys: Sequence[str], low: int, high: int, seed: int) -> Column:
    """Return a uniformly distributed integer in [`low`, `high`), determined by keys and seed."""
    if high <= low:
        raise ValueError(f"high ({high}) must be above low ({low})")
    return F.pmod(content_hash(keys, seed), F.lit(high - low)) + low
