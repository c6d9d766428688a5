"""Single-pass data profiling: shape, first rows, column types and missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import nan_to_null


def shape(df: DataFrame) -> DataFrame:
    """Return one row with `n_rows` and `n_cols`."""
    return df.agg(F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_cols"))


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows, ordered by `order_by`."""
    return df.orderBy(*order_by).limit(n)


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and non-missing count, plus the table's shape."""
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *(
            F.count(nan_to_null(df, name)).alias(f"_known_{i}")
            for i, name in enumerate(df.columns)
        ),
    )
    profiles = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("dtype"),
            F.col(f"_known_{i}").alias("non_null_count"),
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return counts.select(
        F.inline(F.array(*profiles)), "n_rows", F.lit(len(profiles)).alias("n_cols")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column, as `column_name` and `null_count`."""
    null_count = F.col("n_rows") - F.col("non_null_count")
    return schema_profile(df).select("column_name", null_count.alias("null_count"))


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Return `null_counts` for the columns with at least one missing value."""
    return null_counts(df).filter(F.col("null_count") > 0)
