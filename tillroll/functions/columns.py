"""Helpers for referencing columns and handling missing, empty and blank values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks (e.g. in CSV headers)."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null.

    Spark treats NaN as non-null and sorts it above every number, so an unhandled NaN rating would
    skew the median and pass `rating >= 4`.
    """
    data_type = df.schema[name].dataType
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.nanvl(named(name), F.lit(None).cast(data_type))
    return named(name)


def is_empty(name: str) -> Column:
    """Check whether the value is null or an empty string. Spaces do not count as empty."""
    return named(name).isNull() | (named(name).cast("string") == "")


def is_not_blank(name: str) -> Column:
    """Check whether the string contains a non-space character. Never evaluates to null."""
    return named(name).isNotNull() & (F.trim(named(name)) != "")


def blank_to_null(name: str) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return F.when(is_not_blank(name), named(name))
