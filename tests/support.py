"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.schemas import TABLE_SCHEMAS

# Doubles in these columns are rounded to cents and must match exactly; others use a tolerance.
_ROUNDED_SUFFIXES = ("_sales", "_profit", "_spend", "_percentage", "_total", "_2017")


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_order_line(**overrides) -> dict:
    """Build an order line that passes every validation check, then apply `overrides`."""
    return {
        "row_id": 1,
        "order_id": "O1",
        "order_date": "2017-03-15",
        "customer_id": "C1",
        "customer_name": "Customer One",
        "segment": "Household",
        "region": "West",
        "product_id": "P1",
        "product_name": "Desk Phone",
        "category": "Technology",
        "sub_category": "Phones",
        "sales": 100,
        "quantity": 1,
        "discount": 0,
        "profit": 10,
        "loaded_at": datetime(2017, 3, 16, 8),
    } | overrides


def make_change(
    change_id: int, op: str | None, row_id: int | None, **overrides
) -> dict:
    return make_order_line(change_id=change_id, op=op, row_id=row_id, **overrides)


def make_listing(src_order: int, **overrides) -> dict:
    """Build a premium listing with `src_order` as its product ID, then apply `overrides`."""
    return {
        "src_order": src_order,
        "product_id": src_order,
        "title": "Alder",
        "description": "Plain",
        "rating": 4.5,
        "ratings_count": 10,
        "initial_price": 2000,
        "in_stock": True,
        "category": "bags",
        "listed_on": date(2016, 1, 1),
    } | overrides


def update(update_id: int, **overrides) -> dict:
    return (
        make_listing(update_id, update_id=update_id, scraped_at=datetime(2019, 2, 1))
        | overrides
    )


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `table`. Decimals may be numbers or strings."""
    schema = TABLE_SCHEMAS[table]
    decimal_cols = [
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    ]
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def append_parquet(data_dir: Path, table: str, rows: Iterable[dict]) -> str:
    """Append `rows` to `table` in `data_dir` as one Parquet file, and return the table's path."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    part_index = len(list(path.iterdir()))
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table, rows), path / "_arriving")
    (path / "_arriving").rename(path / f"part-{part_index:05d}.parquet")
    return str(path)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows that may contain nulls and NaN. Doubles may be inexact, so compare them last."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that `df` contains exactly the `expected` rows, in any order."""
    actual = sort_rows(df.collect())
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    is_rounded = [name.endswith(_ROUNDED_SUFFIXES) for name in df.columns]
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(*cell)
            for cell in zip(actual_row, expected_row, is_rounded, strict=True)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the result of `sql` in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert df.columns == list(expected.columns)
    assert_rows(df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config within a `with` block."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(actual: object, expected: object, is_rounded: bool) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    # Above 2**53 cents, even casting a single decimal to double differs between engines.
    if is_rounded and abs(expected) < 1e13:
        return actual == expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
