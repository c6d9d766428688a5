"""Tests comparing sketch estimates with exact results, on tables that exceed sketch capacity."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    connect_duckdb,
    make_df,
    make_order_line,
    sample_data_dir,
)
from tillroll.sales import estimates, queries


@pytest.fixture(params=["large", "odd", "null"])
def data_dir(request, data_dirs):
    return (
        sample_data_dir("sf0.1")
        if request.param == "large"
        else data_dirs[request.param]
    )


def close_to(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def assert_quantile_rank(
    estimate, sorted_values: list, quantile: float, tolerance: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate)
    max_rank = bisect_right(sorted_values, estimate)
    assert max_rank > min_rank, f"{estimate} does not occur"
    assert min_rank <= (quantile + tolerance) * len(sorted_values)
    assert max_rank >= (quantile - tolerance) * len(sorted_values)


def test_approx_cardinalities(spark, data_dir):
    exact = tuple(queries.dimension_cardinalities(spark, data_dir).first())
    assert tuple(
        queries.approx_dimension_cardinalities(spark, data_dir).first()
    ) == close_to(exact)


def test_cardinality_counts_empty_string_but_not_null(spark):
    lines = make_df(
        spark,
        "order_lines",
        [make_order_line(region=region) for region in ("", None, "West")],
    )
    assert (
        estimates.approx_dimension_cardinalities(lines).first()["unique_regions"] == 2
    )


def test_approx_orders_per_period(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(r"""
        SELECT period, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (
            SELECT *, unnest([left(order_date, 7), left(order_date, 4), 'all']) AS period
            FROM order_lines
            WHERE regexp_matches(order_date, '^[1-9]\d{3}-\d\d-\d\d')
                AND try_cast(left(order_date, 10) AS DATE) IS NOT NULL
        )
        GROUP BY period ORDER BY period
    """)
    estimated = sorted(queries.approx_period_orders(spark, data_dir).collect())
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2] and actual[2:] == close_to(expected[2:])


def test_merges_sketches_from_separate_batches(spark):
    first, second = (
        estimates.monthly_sketches(
            make_df(
                spark, "order_lines", [make_order_line(order_id=i) for i in order_ids]
            )
        )
        for order_ids in (["O1", "O2"], ["O2", "O3"])
    )
    periods = estimates.approx_period_orders(first.union(second))
    assert_rows(periods, [(period, 4, 3, 1) for period in ("2017-03", "2017", "all")])


def test_approx_quantiles(spark, data_dir):
    groups = connect_duckdb(data_dir).sql("""
        SELECT category, measure, list(amount ORDER BY amount)
        FROM (UNPIVOT order_lines ON sales, profit INTO NAME measure VALUE amount)
        GROUP BY ALL
    """)
    amounts = {
        (category, measure): values for category, measure, values in groups.fetchall()
    }
    rows = queries.approx_sales_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 6 * len(amounts)
    for category, measure, percentile, count, estimate in rows:
        assert count == len(amounts[category, measure])
        assert_quantile_rank(
            estimate, amounts[category, measure], percentile / 100, 0.002
        )


def test_approx_median_imputation(spark, data_dir):
    source = connect_duckdb(data_dir).sql(
        "SELECT row_id, order_id, product_id, profit FROM order_lines"
    )
    rows = source.fetchall()
    profits = sorted(row[3] for row in rows if row[3] is not None)
    imputed = queries.approx_fill_median(spark, data_dir)
    median = imputed.first()["profit"]
    assert_rows(imputed, [(*row[:3], median) for row in rows if row[3] is None])
    if profits:
        assert_quantile_rank(median, profits, 0.5, 0.001)
    else:
        assert median is None


def test_median_imputation_preserves_rows_schema_and_precision(spark):
    max_profit = Decimal("99999999999999.9999")
    lines = make_df(
        spark,
        "order_lines",
        [make_order_line(profit=p) for p in (max_profit, max_profit, 1, None)],
    )
    imputed = estimates.approx_fill_median(lines)
    assert imputed.drop("profit_missing").dtypes == lines.dtypes
    assert [row["profit"] for row in imputed.collect()] == [
        max_profit,
        max_profit,
        1,
        max_profit,
    ]


def assert_frequent_items(actual: list, exact_counts: dict[str, int]) -> None:
    n = sum(exact_counts.values())
    frequent_ids = {
        product_id for product_id, count in exact_counts.items() if count >= 0.005 * n
    }
    assert {row[0] for row in actual} >= frequent_ids
    for product_id, estimate, total in actual:
        assert exact_counts[product_id] >= 0.004 * n
        assert abs(estimate - exact_counts[product_id]) <= 0.001 * n and total == n


def test_approx_frequent_products(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        "SELECT product_id, count(*) FROM order_lines WHERE trim(product_id, ' ') <> '' GROUP BY 1"
    )
    actual = queries.approx_frequent_products(spark, data_dir).collect()
    assert_frequent_items(actual, dict(exact_counts.fetchall()))


def test_approx_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    product = (
        F.when(bucket < 5, -1)
        .when(bucket < 8, -2)
        .when(bucket < 300, -3)
        .otherwise(F.col("id"))
    )
    lines = spark.range(200_000, numPartitions=4).select(
        product.cast("string").alias("product_id")
    )
    actual = estimates.approx_frequent_products(lines).collect()
    assert {row["product_id"] for row in actual} == {"-1", "-3"}
    assert_frequent_items(actual, dict(lines.groupBy("product_id").count().collect()))
