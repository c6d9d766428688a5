"""Filling and dropping missing values. Null and NaN count as missing; empty strings do not."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from tillroll.functions.columns import nan_to_null
from tillroll.operators.joins import lookup_join
from tillroll.operators.quantiles import exact_median, exact_medians, group_medians

_MAX_DECIMAL_PRECISION = 38


def fill_constant(
    df: DataFrame, column: str, value: float | Decimal | str | None
) -> DataFrame:
    """Fill missing values with `value`, widening the column type if necessary."""
    return df.withColumn(column, F.coalesce(nan_to_null(df, column), F.lit(value)))


def fill_median(df: DataFrame, *columns: str) -> DataFrame:
    """Fill missing values with each column's exact median, which is computed eagerly.

    A median may lie between two values, so integers become doubles and decimal scale grows by one.
    """
    for column, median in exact_medians(df, columns).items():
        source_type = df.schema[column].dataType
        if not isinstance(source_type, DecimalType):
            target_type = DoubleType()
        elif source_type.precision < _MAX_DECIMAL_PRECISION:
            target_type = DecimalType(source_type.precision + 1, source_type.scale + 1)
        else:
            target_type = source_type
        filled = F.coalesce(
            nan_to_null(df, column).cast(target_type), F.lit(median).cast(target_type)
        )
        df = df.withColumn(column, filled)
    return df


def fill_median_by_group(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Fill missing values with the group median, falling back to the overall median.

    Adds `<column>_source`: 'given', the names of the keys, 'overall', or 'none' if still missing.
    """
    candidates = {
        "given": nan_to_null(df, column),
        ",".join(keys): F.col("_median"),
        "overall": F.lit(exact_median(df, column)).cast("double"),
    }
    sources = [
        F.when(value.isNotNull(), source) for source, value in candidates.items()
    ]
    return (
        lookup_join(df, group_medians(df, keys, column, "_median"), keys)
        .withColumn(f"{column}_source", F.coalesce(*sources, F.lit("none")))
        .withColumn(column, F.coalesce(*candidates.values()))
        .drop("_median")
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of `columns`."""
    for column in columns:
        df = df.filter(nan_to_null(df, column).isNotNull())
    return df
