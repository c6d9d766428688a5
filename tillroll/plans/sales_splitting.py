"""Job that splits the denormalised sales table into a star schema of customers, products and lines.

Each surrogate key is a hash of the dimension's columns, so fact rows get their keys without a join
and keys do not depend on the physical layout of the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.sources.tables import write_table

_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "segment")
_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category")
_MAX_SEEDS = 20


def split_sales_tables(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write `customers`, `products` and `lines`, check referential integrity, and rejoin them.

    Each dimension row is a distinct combination of its columns, so an id with two names has two
    rows. All three tables are overwritten, so rerunning after a failure leaves them consistent.
    """
    customers, customer_key = _write_dimension(
        lines, _CUSTOMER_COLUMNS, "customer", output_dir
    )
    products, product_key = _write_dimension(
        lines, _PRODUCT_COLUMNS, "product", output_dir
    )
    keyed = lines.select(customer_key, product_key, "*")
    joined = facts = write_table(
        keyed.drop(*_CUSTOMER_COLUMNS, *_PRODUCT_COLUMNS), f"{output_dir}/lines"
    )
    for key, dimension in ("customer_key", customers), ("product_key", products):
        if not facts.select(key).distinct().join(dimension, key, "left_anti").isEmpty():
            raise RuntimeError(
                f"a line's {key} is unknown; the input changed while it was read"
            )
        joined = lookup_join(joined, dimension, [key], "inner")
    return joined.select(keyed.columns)


def _write_dimension(
    lines: DataFrame, columns: Sequence[str], name: str, output_dir: str
) -> tuple[DataFrame, Column]:
    """Write a dimension and return it with its key expression, using the first collision-free seed."""
    for seed in range(_MAX_SEEDS):
        key = _surrogate_key(columns, seed).alias(f"{name}_key")
        dimension = lines.select(*columns).distinct().select(key, *columns)
        stored_dimension = write_table(dimension, f"{output_dir}/{name}s")
        if (
            stored_dimension.groupBy(f"{name}_key")
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        ):
            return stored_dimension, key
    raise RuntimeError(f"there are too many {name}s for 64-bit keys")


def _surrogate_key(columns: Sequence[str], seed: int) -> Column:
    # xxhash64 skips nulls, so follow each value with a null indicator.
    return F.xxhash64(
        F.lit(seed), *(expr for name in columns for expr in (name, F.isnull(name)))
    )
