"""Projections and derived columns, designed for chaining with `DataFrame.transform`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import named
from tillroll.functions.draws import keyed_randint
from tillroll.schemas import require_columns


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in the given order, raising `SchemaError` if any is missing."""
    require_columns(df.columns, columns)
    return df.select(*map(named, columns))


def copy_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Copy column `source` to `target`, keeping the original."""
    return df.withColumn(target, named(source))


def seeded_randint(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    low: int = 1,
    high: int = 11,
    seed: int = 42,
) -> DataFrame:
    """Add a uniform random integer in [low, high) that depends only on `seed` and `keys`."""
    return df.withColumn(name, keyed_randint(keys, low, high, seed))


def line_total(
    df: DataFrame, price: str, quantity: str, name: str = "total_amount"
) -> DataFrame:
    """Add the unrounded product of `price` and `quantity`, or null on overflow."""
    return df.withColumn(name, F.try_multiply(named(price), named(quantity)))
